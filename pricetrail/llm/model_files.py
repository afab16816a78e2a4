"""Save and load fitted models, so that later jobs can reuse them without refitting.

Each model is stored as a directory. Large fields, such as token counts or indexed vectors, are
Parquet tables written by the executors. The rest is a single row of JSON, which is written last and
acts as the commit marker. Nothing is pickled, so loading a model executes no code from its files.
"""

from __future__ import annotations

import json
from base64 import b64decode, b64encode
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from io import BytesIO
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a language identifier, a toxicity, quality or language model, or a vector index.

    `path` can be on any file system that Spark can write to. Existing data is never overwritten:
    saving over a model fails.
    """
    metadata = {
        "kind": [type(model).__name__],
        "parts": [json.dumps(_stored(model, path))],
    }
    spark.createDataFrame(pa.table(metadata)).write.parquet(
        f"{path}/model", compression="zstd"
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a `model_class` instance saved by `save_model`. Its tables must remain under `path`."""
    metadata = spark.read.parquet(f"{path}/model").first()
    if metadata.kind != model_class.__name__:
        raise ValueError(
            f"{path} holds a {metadata.kind}, not a {model_class.__name__}."
        )
    return _deserialize(spark, model_class, json.loads(metadata.parts), path)


def _stored(obj: Any, path: str) -> Any:
    """Serialize `obj` to JSON-compatible values. DataFrames are written to `path` instead."""
    if isinstance(obj, Broadcast):
        return _stored(obj.value, path)
    if is_dataclass(obj):
        field_names = [field.name for field in fields(obj) if field.init]
        return {
            name: _stored(getattr(obj, name), f"{path}/{name}") for name in field_names
        }
    if isinstance(obj, DataFrame):
        obj.write.parquet(path, compression="zstd")
        return None
    if isinstance(obj, np.ndarray):
        np.save(buffer := BytesIO(), obj, allow_pickle=False)
        return b64encode(buffer.getvalue()).decode()
    if isinstance(obj, Mapping):
        return [[key, _stored(value, path)] for key, value in obj.items()]
    return [obj.start, obj.stop, obj.step] if isinstance(obj, range) else obj


def _deserialize(spark: SparkSession, type_hint: Any, data: Any, path: str) -> Any:
    """Deserialize the output of `_stored` into a value of type `type_hint`."""
    target_type = get_origin(type_hint) or type_hint
    if target_type is Broadcast:
        return spark.sparkContext.broadcast(
            _deserialize(spark, get_args(type_hint)[0], data, path)
        )
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        kwargs = {
            key: _deserialize(spark, field_types[key], data[key], f"{path}/{key}")
            for key in data
        }
        return target_type(**kwargs)
    if target_type is DataFrame:
        return spark.read.parquet(path)
    if target_type is np.ndarray:
        return np.load(BytesIO(b64decode(data)), allow_pickle=False)
    if target_type in (dict, Mapping):
        return {
            key: _deserialize(spark, get_args(type_hint)[1], value, path)
            for key, value in data
        }
    return range(*data) if target_type is range else data
