"""Spending and balance reports."""
