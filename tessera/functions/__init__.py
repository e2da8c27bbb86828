"""Column-level helpers that stay inside Spark's generated code."""
