"""Structured Streaming jobs that update results incrementally as files arrive.

Corrections to model output arrive long after their event time, so these jobs use no watermark: late
rows update the result instead of being dropped.
"""
