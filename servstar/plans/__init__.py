"""End-to-end plans: loading the star, publishing views, exports and refreshes."""
