"""The analyses a user runs: each takes (spark, source folder, parameters) and returns a DataFrame."""
