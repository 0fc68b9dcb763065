"""Structured Streaming versions of the recurring jobs, reading from the landing folder.

Late data is always accepted, so there are no watermarks; state is kept in the store's tables. Each micro-batch is one
atomic, idempotent commit, which together with Spark's checkpointing gives exactly-once semantics. The final tables
do not depend on arrival order, batch boundaries or restarts.
"""
