"""Column expressions shared by the jobs; all are Spark built-ins, no Python UDFs."""
