"""Column expressions built from native Spark functions, so they benefit from code generation."""
