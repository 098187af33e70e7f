"""Merchant table maintenance, enrichment and alias resolution."""
