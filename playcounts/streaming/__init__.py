"""Structured Streaming jobs that consume the topic of play messages.

Plays can arrive days late, and partitions lag behind each other. The jobs therefore use neither
watermarks nor Spark's state store: each micro-batch is aggregated independently and merged into
persistent tables, so late plays are never dropped and no state accumulates on the executors.
"""
