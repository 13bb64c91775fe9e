"""Web shop analytics queries. Each takes DataFrames and returns a DataFrame."""
