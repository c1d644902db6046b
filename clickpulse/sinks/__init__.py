"""Output tables: versioned Parquet snapshots, the latest-value store and checkpointed intermediates."""
