"""Column expressions. All are built from native Spark functions, so none needs a Python worker."""
