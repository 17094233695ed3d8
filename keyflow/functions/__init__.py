"""Column functions: built-in Spark expressions for the per-record work."""
