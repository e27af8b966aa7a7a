"""Column expressions: number parsing, rounding, labels and lineage."""
