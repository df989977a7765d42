"""Column expressions shared by sources and operators, implemented entirely with Spark built-ins."""
