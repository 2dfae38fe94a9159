"""Domain-neutral table operators composed from Spark DataFrame calls."""
