"""Typed table reads, the ingest job and file sinks."""
