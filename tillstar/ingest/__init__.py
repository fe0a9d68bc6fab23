"""Branch export ingestion: validation, landing, archiving and raw zone compaction."""
