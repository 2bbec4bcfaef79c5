"""Versioned model storage. A version is committed by writing a single small metadata record."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from learnspark.config import DEFAULTS, Settings
from learnspark.models.bundle import ModelBundle
from learnspark.sources import storage


@dataclass(frozen=True)
class ModelStore:
    """A model registry in which the latest published version is active and earlier versions remain loadable.

    `names` provides the artifact file names.
    """

    spark: SparkSession
    root: str
    names: Settings = DEFAULTS

    def versions(self) -> list[int]:
        file_names = storage.children(self.spark, f"{self.root}/versions")
        return sorted(
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )

    def active_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No model version is published in {self.root!r}")
        return versions[-1]

    def record(self, version: int) -> dict:
        """Return the metadata recorded when the version was published."""
        return storage.read_json(self.spark, f"{self.root}/versions/{version}.json")

    def folder(self, version: int) -> str:
        return self.record(version)["folder"]

    def load(self, version: int | None = None) -> ModelBundle:
        """Load a model version, defaulting to the active one."""
        return ModelBundle.load(
            self.spark, self.folder(version or self.active_version()), self.names
        )

    def new_folder(self) -> str:
        """Return a unique path for a candidate model's artifacts, which readers do not see until it is published."""
        return f"{self.root}/models/{uuid.uuid4().hex}"

    def publish(self, model_dir: str, **metadata: object) -> int:
        """Validate that the model in `model_dir` loads, then publish it as the active version."""
        ModelBundle.load(self.spark, model_dir, self.names)
        version = max(self.versions(), default=0) + 1
        record = {
            "version": version,
            "folder": storage.qualify_path(self.spark, model_dir),
            **metadata,
        }
        storage.write_json(self.spark, f"{self.root}/versions/{version}.json", record)
        return version
