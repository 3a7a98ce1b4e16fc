"""Structured Streaming jobs: ingest, windowed and running counts, popularity totals and boards."""
