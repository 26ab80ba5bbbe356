"""velolake: a Spark-native lake for bike-share station-availability feeds.

The package validates nested JSON feed documents against a data contract,
flattens and cleans them into typed station observations, deduplicates and
upserts those into a date-partitioned master table, and rolls them up into a
weekly utilization report. Every operator is a ``DataFrame -> DataFrame``
function or a column builder; jobs in :mod:`velolake.plans` compose them and
:mod:`velolake.streaming` runs them incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
