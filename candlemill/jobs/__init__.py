"""Scheduled jobs. Each takes a :class:`~candlemill.sources.store.Store`, validates its arguments before writing
anything, and is safe to rerun after an interruption."""
