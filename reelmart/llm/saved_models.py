"""Save and load fitted models, so that later crawls are scored consistently without retraining.

A saved model is a directory with one JSON file for the parameters, whose size is bounded, and a Parquet table for
any vocabulary, whose size is not. Nothing is pickled, so loading a model never executes code from its files.
"""

from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.crf import Tagger
from reelmart.llm.hmm import HiddenMarkovModel
from reelmart.llm.language_model import Alphabet, LanguageModel
from reelmart.llm.quality_classifier import Discriminant, Gaussian
from reelmart.llm.toxicity import ToxicityModel
from reelmart.sources.files import Folder, generate_unique_name, create_writer

Model = Discriminant | LanguageModel | ToxicityModel

_PARAMETERS_FILE = "model.json"
_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        Discriminant,
        Gaussian,
        LanguageModel,
        Alphabet,
        HiddenMarkovModel,
        ToxicityModel,
        Tagger,
    )
}


def _serialize(value: Any, folder: Folder) -> Any:
    if is_dataclass(value):
        members = {
            field.name: _serialize(getattr(value, field.name), folder)
            for field in fields(value)
        }
        return {"part": type(value).__name__, "members": members}
    if isinstance(value, DataFrame):
        table = generate_unique_name("table")
        create_writer(value).parquet(folder.path(table))
        return {"table": table}
    if isinstance(value, np.ndarray):
        return {"numbers": value.tolist(), "type": value.dtype.name}
    return {"words": value.to_pylist()} if isinstance(value, pa.Array) else value


def _deserialize(serialized: Any, folder: Folder) -> Any:
    match serialized:
        case {"part": class_name, "members": members}:
            return _SERIALIZABLE_CLASSES[class_name](
                **{
                    name: _deserialize(member, folder)
                    for name, member in members.items()
                }
            )
        case {"table": table}:
            return folder.spark.read.parquet(folder.path(table))
        case {"numbers": values, "type": dtype}:
            return np.array(values, dtype)
        case {"words": words}:
            return pa.array(words, pa.string())
    return serialized


def save_model(spark: SparkSession, model: Model, location: str) -> None:
    """Save a model atomically. Raises `FileExistsError` if the directory already contains one."""
    folder = Folder(spark, location)
    if folder.exists(_PARAMETERS_FILE):
        raise FileExistsError(f"{folder.location} holds a model already")
    folder.write_note(_serialize(model, folder), _PARAMETERS_FILE)


def load_model(spark: SparkSession, location: str) -> Model:
    """Load a saved model, which reproduces the original's scores. Raises `FileNotFoundError` if there is none."""
    folder = Folder(spark, location)
    if not folder.exists(_PARAMETERS_FILE):
        raise FileNotFoundError(f"{folder.location} holds no model")
    return _deserialize(folder.read_note(_PARAMETERS_FILE), folder)
