"""Structured Streaming over a landing area: file arrivals as a stream, and
a ``foreachBatch`` loader that applies each arriving file as its own
idempotent batch."""
