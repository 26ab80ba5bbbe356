"""Incremental jobs on Structured Streaming.

Every stream keeps a checkpoint, so a restart resumes after the last
committed micro-batch, and uses a run-once trigger (``availableNow``) that
drains the input present at start and stops, which is how a scheduled
incremental job runs. Sinks are exactly-once: either Spark's file sink,
which commits files through its own log, or ``foreachBatch`` steps that are
idempotent, so replaying a committed batch changes nothing.
"""
