"""Structured Streaming jobs that incrementally update tables as deliveries arrive.

Records can arrive days late and must not be dropped, so Spark cannot use a watermark to evict
state. State is stored in the target tables instead (``sinks.incremental``). Each micro-batch is
pre-aggregated by key to mitigate skew from hot keys, then merged with the existing rows for those
keys. Results do not depend on arrival order, batch boundaries or restarts.

Each job takes input streams and a namespace, and returns a running query. Without ``every``, it
processes all available data and stops; restarting it resumes from its checkpoint.
"""
