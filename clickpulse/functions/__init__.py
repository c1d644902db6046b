"""Column expressions shared by every job: all built-in Spark functions, no UDFs."""
