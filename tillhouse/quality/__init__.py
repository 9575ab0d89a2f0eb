"""Data quality checks for source files, feeds and each layer's output tables."""
