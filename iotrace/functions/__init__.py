"""Column expressions: features, type coercion, strict JSON and repeatable hashing."""
