"""Structured Streaming jobs.

Every stream reads files with a fixed schema, checkpoints its progress and
state, and writes through an exactly-once path: the file sink for appends,
or ``foreachBatch`` upserts into versioned keyed tables, where replaying a
micro-batch rewrites the same version.  Each job can run continuously or, as
here, with ``availableNow`` to drain what has arrived and stop.
"""
