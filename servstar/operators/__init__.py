"""Operators of the warehouse: plain DataFrame → DataFrame functions."""
