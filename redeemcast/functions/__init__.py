"""Row-level expressions. Each takes column names and returns a native Spark `Column`."""
