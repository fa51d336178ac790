"""Column expressions for money, text, time and item arrays. All use built-in Spark functions, with no Python UDFs."""
