"""Structured Streaming jobs that incrementally update stored results as files arrive.

No job sets a watermark, so late-arriving responses and corrections are never dropped.
"""
