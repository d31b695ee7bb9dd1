"""Incremental versions of the jobs, built on Structured Streaming.

No stream has a watermark: rows arrive days late, and dropping one would lose a sale. Every micro-batch is
idempotent and published in a single commit, so a stream can be stopped at any time.
"""
