"""Structured Streaming jobs that update stored tables as extracts arrive.

No stream uses a watermark: a line of any age can be cleared again, so late data is never dropped.
"""
