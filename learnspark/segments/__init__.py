"""Cluster learners by their onboarding answers and profile the resulting segments."""
