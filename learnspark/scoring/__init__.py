"""Validation, scoring and drift monitoring for prediction requests."""
