"""Column expressions: pair scores, ranking metrics and field parsers."""
