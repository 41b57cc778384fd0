"""Column expressions for flight records, using only Spark built-ins and no Python UDFs."""
