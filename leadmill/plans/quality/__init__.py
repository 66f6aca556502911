"""Data quality checks on the dumps before and after a load."""
