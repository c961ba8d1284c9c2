"""Data lake jobs: compact, ingest, rebuild, audit and query."""
