"""servstar: a Spark-native warehouse for service-request data.

It loads raw customers, suppliers, operators and request records into a
key-checked star schema with an hourly time dimension, and computes the
headline KPIs (request volume, completed revenue, mean service time and
repeat-customer rate) overall, per slice, and as streaming or incremental
results. Every operator is a function over DataFrames, so Catalyst plans
the work and it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
