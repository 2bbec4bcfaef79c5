"""Purchase classifiers, with model comparison, calibration, storage and export."""
