"""Record readers: captured Parquet tables, file-stream replay, Kafka options and the text envelope."""
