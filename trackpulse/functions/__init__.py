"""Column expressions shared by the models. All are built from native Spark functions."""
