"""Structured Streaming versions of the frequency operators.

Streams are read with Spark's file source (any other source giving the same columns
works, such as Kafka after a cast). Results are written through ``foreachBatch``
into per-epoch folders: a replayed epoch overwrites its own folder, so a restart from
the checkpoint never counts a micro-batch twice.
"""
