"""Structured Streaming jobs that keep tables up to date between daily runs.

Watermarks are not used because hospital data can arrive weeks late and must still be processed. Small state,
such as one row per hour or drug, is kept in Spark's state store. State that grows with the data is persisted
in tables. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
