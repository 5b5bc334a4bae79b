"""Structured Streaming versions of the monitoring and export jobs."""
