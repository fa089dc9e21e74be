"""Save and load fitted classifiers as JSON, so one model can score many corpora.

Files contain only numbers and strings, and loading a file never executes code from it.
"""

import inspect
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from nextbuy.llm.additive import AdditiveModel
from nextbuy.llm.boosted_trees import CalibratedTrees, Forest
from nextbuy.llm.quality_classifier import FEATURES
from nextbuy.llm.toxicity import ToxicityFeatures, ToxicityModel
from nextbuy.llm.training import Bins
from nextbuy.sources.files import Location

Classifier = AdditiveModel | ToxicityModel

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        AdditiveModel,
        Bins,
        CalibratedTrees,
        Forest,
        ToxicityFeatures,
        ToxicityModel,
    )
}


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a model from ``fit_quality`` or ``fit_toxicity``. The file must not already exist."""
    payload = {"features": _get_feature_names(model), "model": _encoded(model)}
    Location(spark, path).write_json(payload, replace=False)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the model at ``path``. Raise ``ValueError`` if its feature list is out of date."""
    payload = Location(spark, path).read_json()
    if payload is None:
        raise FileNotFoundError(path)
    model = _decoded(payload["model"])
    if payload["features"] != _get_feature_names(model):
        raise ValueError(f"{path} was fitted on other features; fit it again")
    return model


def _get_feature_names(model: Classifier) -> list[str]:
    return list(
        model.features.named(b"") if isinstance(model, ToxicityModel) else FEATURES
    )


def _encoded(value: Any) -> Any:
    match value:
        case np.ndarray():
            return {
                "type": value.dtype.name,
                "shape": value.shape,
                "items": value.ravel().tolist(),
            }
        case tuple():
            return list(map(_encoded, value))
        case str() | int() | float():
            return value
    field_names = inspect.signature(type(value)).parameters
    fields = {name: _encoded(getattr(value, name)) for name in field_names}
    return {"part": type(value).__name__, "fields": fields}


def _decoded(value: Any) -> Any:
    match value:
        case {"type": dtype, "shape": shape, "items": items}:
            return np.array(items, dtype).reshape(shape)
        case {"part": class_name, "fields": fields}:
            return _SERIALIZABLE_CLASSES[class_name](
                **{name: _decoded(field) for name, field in fields.items()}
            )
        case list():
            return tuple(map(_decoded, value))
    return value
