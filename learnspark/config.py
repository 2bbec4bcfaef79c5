"""Job settings, with optional overrides from a YAML or JSON configuration file."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from learnspark.sources import storage

SVM_KERNELS = ("rbf", "linear")


def _config_field(key: str, default: Any) -> Any:
    return field(default=default, metadata={"key": key})


@dataclass(frozen=True)
class Settings:
    """Job settings. Each field declares its dotted configuration key and default value."""

    seed: int = _config_field("seed", 42)

    data_path: str = _config_field("data.path", "")
    target: str = _config_field("data.target", "purchased")
    test_size: float = _config_field("data.test_size", 0.2)
    model_dir: str = _config_field("artifacts.model_dir", "artifacts")
    model_file: str = _config_field("artifacts.model_file", "model")
    threshold_file: str = _config_field("artifacts.threshold_file", "threshold.txt")
    metrics_file: str = _config_field("artifacts.metrics_file", "metrics.json")
    baseline_file: str = _config_field(
        "artifacts.drift_baseline_file", "drift_baseline.json"
    )
    lineage_file: str = _config_field("artifacts.lineage_file", "lineage.json")

    epsilon: float = _config_field("features.epsilon", 1e-6)
    minutes_watched_weight: float = _config_field(
        "features.engagement.minutes_watched_weight", 0.6
    )
    days_on_platform_weight: float = _config_field(
        "features.engagement.days_on_platform_weight", 0.3
    )
    courses_started_weight: float = _config_field(
        "features.engagement.courses_started_weight", 10.0
    )
    outlier_factor: float = _config_field("preprocessing.outlier_factor", 1.5)

    logistic_c: float = _config_field("models.logistic_regression.C", 1.0)
    logistic_max_iter: int = _config_field("models.logistic_regression.max_iter", 2000)
    knn_neighbours: int = _config_field("models.knn.n_neighbors", 7)
    svm_c: float = _config_field("models.svm.C", 1.0)
    svm_kernel: str = _config_field("models.svm.kernel", "rbf")
    svm_gamma: str = _config_field("models.svm.gamma", "scale")
    svm_landmarks: int = _config_field("models.svm.landmarks", 256)
    tree_max_depth: int = _config_field("models.decision_tree.max_depth", 8)
    tree_min_leaf: int = _config_field("models.decision_tree.min_samples_leaf", 10)
    forest_trees: int = _config_field("models.random_forest.n_estimators", 400)
    forest_min_leaf: int = _config_field("models.random_forest.min_samples_leaf", 2)
    forest_sample_rows: int = _config_field("models.random_forest.max_samples", 10_000)
    folds: int = _config_field("cv.n_splits", 5)
    target_precision: float = _config_field("business.target_precision", 0.9)
    shapley_background: int = _config_field("explanations.background_rows", 300)
    shapley_walks: int = _config_field("explanations.walks", 600)
    segment_cells: int = _config_field("segments.cells", 4096)

    prediction_log: str = _config_field("monitoring.prediction_log_file", "")
    drift_min_samples: int = _config_field("monitoring.drift_min_samples", 50)
    drift_z: float = _config_field("monitoring.drift_zscore_threshold", 3.0)
    drift_min_features: int = _config_field("monitoring.drift_min_features", 2)
    drift_rate_shift: float = _config_field(
        "monitoring.class_rate_shift_threshold", 0.1
    )

    parity_abs_tolerance: float = _config_field(
        "benchmarking.parity_abs_tolerance", 0.04
    )
    parity_mean_tolerance: float = _config_field(
        "benchmarking.parity_mean_tolerance", 0.01
    )

    def __post_init__(self) -> None:
        if self.svm_kernel not in SVM_KERNELS:
            raise ValueError(
                f"The SVM kernel must be one of {SVM_KERNELS}, not {self.svm_kernel!r}"
            )

    @classmethod
    def from_mapping(cls, config: dict) -> Settings:
        """Build settings from a nested mapping, ignoring unknown keys."""
        overrides = {}
        for setting in fields(cls):
            value = config
            for part in setting.metadata["key"].split("."):
                value = value.get(part) if isinstance(value, dict) else None
            if value is not None:
                overrides[setting.name] = type(setting.default)(value)
        return cls(**overrides)

    def to_mapping(self) -> dict:
        """Return all settings as a nested mapping in the configuration file layout."""
        config = {}
        for setting in fields(self):
            *sections, leaf_key = setting.metadata["key"].split(".")
            node = config
            for section in sections:
                node = node.setdefault(section, {})
            node[leaf_key] = getattr(self, setting.name)
        return config


DEFAULTS = Settings()


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a `.json` file, or parse any other extension as YAML (requires PyYAML)."""
    storage.require_path(spark, path, "configuration file")
    text = storage.read_text(spark, path)
    if path.endswith(".json"):
        return Settings.from_mapping(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"Reading {path} needs PyYAML; install it or use a .json file"
        ) from error
    return Settings.from_mapping(yaml.safe_load(text) or {})


def save_settings(spark: SparkSession, settings: Settings, output_dir: str) -> str:
    """Write the settings to `config.json` in `output_dir` and return the file path."""
    path = f"{output_dir}/config.json"
    storage.write_json(spark, path, settings.to_mapping())
    return path
