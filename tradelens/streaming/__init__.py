"""Structured Streaming jobs that update tables incrementally and exactly once, however late the data arrives."""
