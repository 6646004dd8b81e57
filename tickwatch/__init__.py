"""tickwatch: trade surveillance on Spark.

Turns trade feeds into price bars, raises rule-based alerts, builds daily
features and anomaly models, and keeps the alert and trade stores that the
lookups read. Every operator is a function from DataFrames to a DataFrame so
the same code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
