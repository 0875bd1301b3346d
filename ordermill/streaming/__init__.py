"""Structured Streaming jobs that update stored tables with exactly-once semantics.

Duplicates and corrections must be handled however late they arrive, so state cannot be evicted
with a watermark. It is instead stored in tables and committed atomically with the job's output.
"""
