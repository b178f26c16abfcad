"""Structured Streaming forms of the cleaning steps.

Row-local steps (parsing, tagging) run unchanged on a stream.  Keyed steps keep their state in
Spark's state store: the first listing per name and the running count per skill are streaming
aggregations emitted in update mode.  Sinks write one folder per micro-batch with overwrite,
so a replayed batch after a restart replaces its own earlier attempt: exactly-once output on
top of the checkpointed source offsets.
"""
