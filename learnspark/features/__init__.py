"""Feature engineering, data splitting and feature encoding for learner data."""
