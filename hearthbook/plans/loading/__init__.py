"""Statement ingestion and load history audits."""
