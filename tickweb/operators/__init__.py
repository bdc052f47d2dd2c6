"""Reusable DataFrame operators: relational helpers, ranking and top-N, sketches."""
