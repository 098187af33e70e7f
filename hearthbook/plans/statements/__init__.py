"""Per-stage parsing output and data quality checks for pending statement files."""
