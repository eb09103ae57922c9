"""Structured Streaming versions of the continuous loads.

Every stream keeps its progress (and, where it aggregates or deduplicates,
its state) in a checkpoint folder, so it can be stopped and restarted
without losing or repeating rows.  Sinks are either Spark's file sink
(exactly once by its commit log) or ``foreachBatch`` writes that replace
the micro-batch's own load partition, so a replayed micro-batch overwrites
its earlier attempt.
"""
