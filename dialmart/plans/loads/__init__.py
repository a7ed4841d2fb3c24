"""Export ingestion: file loading, type casting, upserts, incremental loads and restatements."""
