"""A Spark-native warehouse for user transaction data.

Loads users, level changes, deposits, withdrawals and app events into a
dimensional warehouse on Parquet, incrementally and replay-safely; answers
business questions over the feeds; exports the warehouse as CSV; and keeps
streaming copies of the fact tables and live aggregates.
"""

__version__ = "0.1.0"
