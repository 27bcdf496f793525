"""Column expressions for text, timestamps and hash keys, using Spark built-in functions."""
