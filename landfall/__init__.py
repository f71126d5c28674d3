"""landfall: a Spark-native loader for file-drop warehouses.

CSV files land in a folder; each is routed to a table by its name, cleaned,
validated and deduplicated, keyed by a stable email hash, and applied to a
type-2 users dimension or an upserted transactions fact. Everything is
expressed with DataFrame, SQL and Structured Streaming APIs so that Catalyst
plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
