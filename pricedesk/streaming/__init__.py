"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Arbitrarily late rows must still be counted, which rules out watermarks, and without a watermark
Spark's state store would retain every key forever. State is kept in the stored tables instead:
each micro-batch is reduced first and then merged into only the affected keys.
"""
