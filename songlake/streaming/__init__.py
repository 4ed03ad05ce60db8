"""Structured Streaming over landing log files: fact ingest, hourly volume, gap sessions."""
