"""Continuous loads and reports with Structured Streaming.

Every job reads its source as a file stream, keeps its progress (and any
deduplication or aggregation state) in a checkpoint, and can be stopped and
restarted at any point without losing or repeating rows.  Triggers default
to ``availableNow``: process what has arrived, then stop.
"""
