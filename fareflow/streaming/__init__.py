"""Structured Streaming versions of the running trip reports.

``sources`` opens a trip or raw-line feed as a stream, ``jobs`` holds the
streaming transformations, and ``runner`` starts them against durable sinks
with a checkpoint so that a stopped query resumes where it left off, without
losing or double-counting rows.
"""
