"""Structured Streaming jobs over feed files as they land.

Every stream keeps a checkpoint, so a restarted query resumes where the
last committed micro-batch ended.  Sinks are either Spark's file sink, whose
commit log makes each row land exactly once, or ``foreachBatch`` writers
that write each micro-batch to a folder named by its batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""
