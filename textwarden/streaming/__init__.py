"""Structured Streaming jobs.

Documents can arrive days after publication and must not be dropped, so no job sets a watermark.
Jobs persist their state in tables, because a state store would grow without bound. Batch writes
are idempotent, so restarting from a checkpoint neither loses nor double-counts data.
"""
