"""Structured Streaming versions of the log and scan jobs.

Each job is a streaming aggregation whose state is keyed by what the result
is keyed by, so the answer does not depend on arrival order or on how the
input is split into micro-batches.  Results go to a table through
``foreachBatch``; the checkpoint lets a stopped query resume without losing
or double-counting rows.
"""
