"""Data quality checks and analyses that explain the reported metrics."""
