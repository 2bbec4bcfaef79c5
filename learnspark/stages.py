"""Base class for fitted stages and models: Spark ML transformers that store their state in dataclass fields."""

from __future__ import annotations

import importlib
import json
import uuid
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from learnspark.session import new_scratch_dir
from learnspark.sources import storage

METADATA_FILE = "metadata/part-00000"

Fitted = TypeVar("Fitted", bound="Stage")


class Stage(Transformer, MLReadable, MLWritable):
    """Base transformer that gives dataclass subclasses `save` and `load`, including within a `PipelineModel`.

    Fields may hold primitives, arrays, other dataclasses, MLlib models and DataFrames. DataFrames
    are written to Parquet by the executors, so a model can be as large as a table.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


def load_transformer(spark: SparkSession, path: str) -> Transformer:
    """Load a `Stage` or any other saved Spark ML transformer."""
    if storage.exists(spark, f"{path}/{METADATA_FILE}"):
        metadata = storage.read_json(spark, f"{path}/{METADATA_FILE}")
        if "fields" in metadata:
            return _deserialize_value(spark, path, metadata)
    return DefaultParamsReader.loadParamsInstance(path, spark)


def save_and_reload(spark: SparkSession, stage: Fitted) -> Fitted:
    """Save a stage to the shared scratch directory and reload it, so results come from the persisted model."""
    path = new_scratch_dir(spark, "model")
    stage.save(path)
    return load_transformer(spark, path)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        # Artifacts get unique names and metadata is written last, so an existing model stays intact until then.
        spark = self.sparkSession
        header = {"uid": self.stage.uid, "sparkVersion": spark.version, "paramMap": {}}
        storage.write_text(
            spark,
            f"{path}/{METADATA_FILE}",
            json.dumps(header | _serialize_value(path, self.stage)),
        )


class _StageReader(MLReader):
    def load(self, path: str) -> Transformer:
        return load_transformer(self.sparkSession, path)


def _serialize_value(path: str, value: Any) -> Any:
    if is_dataclass(value):
        state = {
            field.name: _serialize_value(path, getattr(value, field.name))
            for field in fields(value)
        }
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            "fields": state,
        }
    if isinstance(value, list | tuple):
        return [_serialize_value(path, item) for item in value]
    if isinstance(value, np.ndarray):
        return {"array": value.tolist()}
    if isinstance(value, DataFrame):
        name = f"table-{uuid.uuid4().hex}"
        value.write.parquet(f"{path}/{name}")
        return {"table": name, "schema": value.schema.toDDL()}
    if isinstance(value, MLWritable):
        name = f"transformer-{uuid.uuid4().hex}"
        value.save(f"{path}/{name}")
        return {"transformer": name}
    return value


def _deserialize_value(spark: SparkSession, path: str, value: Any) -> Any:
    match value:
        case list():
            return [_deserialize_value(spark, path, item) for item in value]
        case {"class": qualified_name, "fields": state}:
            module, _, name = qualified_name.rpartition(".")
            cls = getattr(importlib.import_module(module), name)
            if not is_dataclass(cls):
                raise TypeError(f"{qualified_name} in {path} is not part of a model")
            return cls(
                **{
                    field: _deserialize_value(spark, path, item)
                    for field, item in state.items()
                }
            )
        case {"array": items}:
            return np.array(items)
        case {"table": name, "schema": schema}:
            return spark.read.schema(schema).parquet(f"{path}/{name}")
        case {"transformer": name}:
            return load_transformer(spark, f"{path}/{name}")
    return value
