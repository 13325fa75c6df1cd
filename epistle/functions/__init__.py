"""Column -> Column expressions, all built from Spark SQL built-ins."""
