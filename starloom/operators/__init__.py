"""Table-generic operators: they take column names and work on any table."""
