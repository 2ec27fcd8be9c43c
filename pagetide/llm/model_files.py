"""Saves and loads fitted models, so a model can be trained once and reused across jobs.

A model is stored as a directory: parameters as JSON, and tables that scale with the training data as Parquet.
Loading a model never executes code from these files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from pagetide.llm.boosting import BoostedTrees, Tree
from pagetide.llm.hashed_features import FeatureHasher
from pagetide.llm.html_extraction import Extractor
from pagetide.llm.quality import Gaussian, QualityModel
from pagetide.llm.resampling import ImportanceModel
from pagetide.llm.url_filter import UrlModel
from pagetide.llm.vector_codes import Codebooks
from pagetide.operators.joins import Lookup
from pagetide.sources import files

Model = Codebooks | Extractor | ImportanceModel | QualityModel | UrlModel

_SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (*Model.__args__, BoostedTrees, FeatureHasher, Gaussian, Tree)
}


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model to a new directory. Parameters are written last, so a partial write can't be loaded."""
    table_ids = count()

    def encode(value: Any) -> Any:
        if isinstance(value, Lookup):
            table_name = f"table_{next(table_ids)}"
            value.rows.write.parquet(f"{model_dir}/{table_name}")
            return {
                "table": table_name,
                "column_bytes": list(value.column_bytes.items()),
            }
        if is_dataclass(value):
            return {
                "part": type(value).__name__,
                "values": [encode(getattr(value, f.name)) for f in fields(value)],
            }
        if isinstance(value, np.ndarray):
            return {
                "array": value.ravel().tolist(),
                "type": value.dtype.name,
                "shape": value.shape,
            }
        if isinstance(value, Mapping):
            return {"items": encode(list(value.items()))}
        return list(map(encode, value)) if isinstance(value, list | tuple) else value

    files.write_line(spark, f"{model_dir}/model.json", json.dumps(encode(model)))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model written by `save_model`. It produces exactly the same results as the original."""

    def decode(obj: dict[str, Any]) -> Any:
        if "table" in obj:
            return Lookup(
                spark.read.parquet(f"{model_dir}/{obj['table']}"),
                dict(obj["column_bytes"]),
            )
        if "part" in obj:
            return _SERIALIZABLE_TYPES[obj["part"]](*obj["values"])
        if "array" in obj:
            return np.array(obj["array"], obj["type"]).reshape(obj["shape"])
        return dict(obj["items"])

    path = f"{model_dir}/model.json"
    model_json = files.exists(spark, path) and files.read_line(spark, path)
    if not model_json:
        raise FileNotFoundError(f"{model_dir} holds no complete model.")
    return json.loads(model_json, object_hook=decode)
