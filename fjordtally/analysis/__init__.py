"""Read-only queries on reports and consolidated facts. Each takes DataFrames and returns one."""
