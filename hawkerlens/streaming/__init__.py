"""Structured Streaming jobs: crawl ingest, review table maintenance and the
news history fold. Each uses ``foreachBatch`` with writes that are idempotent
per batch id, and a checkpoint that records which input files were done."""
