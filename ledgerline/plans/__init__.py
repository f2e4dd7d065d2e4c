"""Jobs: each reads the input tables from a folder, runs a part of the
pipeline on Spark, and returns its result as a DataFrame."""
