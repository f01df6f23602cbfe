"""Column expressions for amounts, dates and keys. All are native Spark, with no Python UDFs."""
