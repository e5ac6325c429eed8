"""Jobs over the movie tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""
