"""Structured Streaming jobs over the hit exports: running volumes, session rollups, funnel counts, intraday ingest."""
