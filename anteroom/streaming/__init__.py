"""Structured Streaming jobs for incoming pages and deliveries.

Filings can arrive weeks or years after they were posted, so these jobs do not use watermarks.
Results depend on the arrival order recorded in the rows, never on micro-batch boundaries.
"""
