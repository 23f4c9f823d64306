"""DataFrame building blocks. Each takes and returns DataFrames (or Columns)
and leaves physical planning to Catalyst."""
