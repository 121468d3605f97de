"""Generic DataFrame operators: quality checks, per-key picks, ranking and merges."""
