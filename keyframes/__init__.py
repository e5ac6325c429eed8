"""keyframes: keyed and versioned tables, text loads and movie analytics on Spark DataFrames."""

__version__ = "0.1.0"
