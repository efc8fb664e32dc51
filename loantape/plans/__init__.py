"""Named queries. Each takes a SparkSession and an input data directory and returns a DataFrame."""
