"""Exact evaluation metrics for scored examples."""
