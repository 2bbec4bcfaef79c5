"""Feature importances and Shapley values of purchase models."""
