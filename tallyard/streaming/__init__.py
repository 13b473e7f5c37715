"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, so late rows are never dropped, and results do not depend on arrival order or micro-batch
boundaries.
"""
