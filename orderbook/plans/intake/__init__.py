"""Jobs that ingest, validate and store extracts."""
