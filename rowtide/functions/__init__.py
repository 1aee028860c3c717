"""Column expressions. Unless noted otherwise, they use only Spark built-in functions, avoiding Python UDFs."""
