"""Streaming jobs that update tables incrementally and can be stopped and restarted at any time.

None of them uses a watermark: a bank must not drop late data, so state is retained indefinitely.
"""
