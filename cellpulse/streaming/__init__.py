"""Incremental jobs driven by Structured Streaming."""
