"""Data quality checks for source completeness and plausibility, and the corresponding repairs."""
