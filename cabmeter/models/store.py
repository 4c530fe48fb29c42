"""Persistence for models, their monthly versions and tuned hyperparameters."""

import csv
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from cabmeter.models.linear import FitSummary, LinearModel, ModelSpec, Penalty, Term
from cabmeter.sources.files import (
    child,
    exists,
    glob_paths,
    read_json,
    read_text,
    write_json,
    write_text,
)

_MODEL_FILE = "model.json"
_FORMAT_VERSION = 1
_VERSION_PREFIX = "valid_from="


class ModelMismatchError(ValueError):
    """Raised when a saved model's format, spec or penalty differs from what is expected."""


def save_model(
    spark: SparkSession, model: LinearModel, model_dir: str, overwrite: bool = False
) -> None:
    """Save weights, labels, scales and parameters in one file, so readers never see a partially written model.

    An existing model is replaced only with ``overwrite``, and never by one that was trained on no rows.
    """
    path = child(model_dir, _MODEL_FILE)
    if exists(spark, path):
        if not overwrite:
            raise FileExistsError(f"{model_dir} already holds a model")
        if not model.fit.train_rows:
            raise ValueError(
                f"No rows were left to train on; the model in {model_dir} stays"
            )
    content = {
        "format": _FORMAT_VERSION,
        "spec": asdict(model.spec),
        "penalty": asdict(model.penalty),
        "fit": asdict(model.fit),
        "intercept": model.intercept,
        "terms": [
            {**term._asdict(), "weight": weight, "scale": model.scales[term]}
            for term, weight in model.weights.items()
        ],
    }
    write_json(spark, path, content)


def load_model(
    spark: SparkSession,
    model_dir: str,
    spec: ModelSpec | None = None,
    penalty: Penalty | None = None,
) -> LinearModel:
    """Load a model from its directory, validating it against ``spec`` and ``penalty`` if they are given."""
    content = read_json(spark, child(model_dir, _MODEL_FILE))
    if content is None:
        raise FileNotFoundError(f"{model_dir} holds no saved model")
    if content["format"] != _FORMAT_VERSION:
        raise ModelMismatchError(
            f"The model in {model_dir} has the unknown format {content['format']}"
        )
    saved_spec = content["spec"]
    terms = {
        Term(entry["feature"], entry["label"]): entry for entry in content["terms"]
    }
    model = LinearModel(
        spec=ModelSpec(
            saved_spec["target"],
            tuple(saved_spec["numbers"]),
            tuple(saved_spec["categories"]),
        ),
        penalty=Penalty(**content["penalty"]),
        intercept=content["intercept"],
        weights={term: entry["weight"] for term, entry in terms.items()},
        scales={term: entry["scale"] for term, entry in terms.items()},
        fit=FitSummary(**content["fit"]),
    )
    for actual, expected in ((model.spec, spec), (model.penalty, penalty)):
        if expected is not None and actual != expected:
            raise ModelMismatchError(
                f"The model in {model_dir} has {actual}, not {expected}"
            )
    return model


def save_version(
    spark: SparkSession, model: LinearModel, model_dir: str, valid_from: date
) -> None:
    """Save a model version effective from the given month. Existing versions are never overwritten."""
    save_model(spark, model, _version_folder(model_dir, valid_from))


def load_version(
    spark: SparkSession, model_dir: str, valid_from: date, spec: ModelSpec
) -> LinearModel:
    """Load one version of a model."""
    return load_model(spark, _version_folder(model_dir, valid_from), spec)


def list_versions(spark: SparkSession, model_dir: str) -> list[date]:
    """Return the effective month of each fully written version, oldest first."""
    paths = glob_paths(spark, child(model_dir, f"{_VERSION_PREFIX}*", _MODEL_FILE))
    return [
        date.fromisoformat(path.split("/")[-2].removeprefix(_VERSION_PREFIX))
        for path in paths
    ]


def _version_folder(model_dir: str, valid_from: date) -> str:
    return child(model_dir, f"{_VERSION_PREFIX}{valid_from.isoformat()}")


def write_penalty(spark: SparkSession, penalty: Penalty, path: str) -> None:
    """Write the hyperparameters as a CSV file with a header and one row, overwriting any existing file."""
    write_text(
        spark, path, f"alpha,reg_param\n{penalty.alpha!r},{penalty.reg_param!r}\n"
    )


def read_penalty(spark: SparkSession, path: str) -> Penalty:
    """Read the hyperparameter CSV by column name, ignoring column order and extra columns such as an index."""
    match list(csv.DictReader(read_text(spark, path).splitlines())):
        case [{"alpha": str(alpha), "reg_param": str(reg_param)}]:
            return Penalty(float(alpha), float(reg_param))
        case _:
            raise ValueError(
                f"{path} must hold exactly one row with the columns alpha and reg_param"
            )
