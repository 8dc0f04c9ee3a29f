"""Structured Streaming versions of the bookkeeping jobs."""
