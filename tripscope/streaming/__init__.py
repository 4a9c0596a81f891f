"""Incremental jobs: streaming ingest, live summaries, report upserts."""
