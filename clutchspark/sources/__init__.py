"""Season tables: declared schemas, loading and writing."""
