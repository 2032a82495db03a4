"""Column-level functions: names and text, safe casts, arithmetic, similarity and test statistics."""
