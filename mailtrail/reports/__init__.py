"""Reports on the stored tables and raw feeds. Each takes DataFrames and returns one DataFrame."""
