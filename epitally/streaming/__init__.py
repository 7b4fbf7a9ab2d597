"""Structured Streaming jobs that incrementally update stored tables.

Each job starts a query that writes to a :class:`~epitally.sources.store.Store` and keeps its
checkpoint inside that store. Without an ``interval``, the query processes all available data and
stops; when restarted on the same store, it resumes from the checkpoint. No job uses a watermark,
because reports must be counted no matter how late they arrive.
"""
