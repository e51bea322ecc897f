"""Save fitted models to a directory and load them without the training data.

A model's tables are written to a new subdirectory, and a single commit then records them together
with the mean and the penalties. An interrupted save therefore leaves the previous model current.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from halfstar.models.additive import AdditiveModel, Effect, Term
from halfstar.operators.lookup import Lookup
from halfstar.session import run_concurrently
from halfstar.storage.files import FileSystem, join_path, unique_name
from halfstar.storage.tables import CommitLog


class IncompleteModelError(RuntimeError):
    """The directory has no committed model, or some of the model's data is missing."""


@dataclass(frozen=True)
class SavedModel:
    """An additive model and any extra tables that were saved with it."""

    model: AdditiveModel
    extras: dict[str, Lookup]


def save_model(
    spark: SparkSession,
    model: AdditiveModel,
    path: str,
    extras: Mapping[str, Lookup] | None = None,
    **notes: Any,
) -> None:
    """Write `model` to `path` and commit it as the current version."""
    version = unique_name("model")
    tables = {effect.term.column: effect.table for effect in model.effects} | dict(
        extras or {}
    )
    write_tasks = [
        partial(table.rows.write.parquet, join_path(path, version, name))
        for name, table in tables.items()
    ]
    run_concurrently(spark, write_tasks)
    CommitLog(spark, path).commit(
        {
            "version": version,
            "target": model.target,
            "mean": model.mean,
            "n_rows": model.n_rows,
            "terms": [asdict(term) for term in model.terms],
            "tables": {
                name: _get_table_metadata(table) for name, table in tables.items()
            },
            "notes": notes,
        }
    )


def load_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load the current model. Raises `IncompleteModelError` if it is missing or incomplete."""
    return load_with_extras(spark, path).model


def load_with_extras(spark: SparkSession, path: str) -> SavedModel:
    """Like `load_model`, but also return the extra tables saved with the model."""
    commit = CommitLog(spark, path).latest()
    if commit is None:
        raise IncompleteModelError(f"{path} holds no finished model")
    load_tasks = [
        partial(_load_table, spark, join_path(path, commit["version"], name), metadata)
        for name, metadata in commit["tables"].items()
    ]
    tables = dict(zip(commit["tables"], run_concurrently(spark, load_tasks)))
    terms = [
        Term(term["name"], tuple(term["keys"]), term["penalty"])
        for term in commit["terms"]
    ]
    effects = tuple(Effect(term, tables.pop(term.column)) for term in terms)
    model = AdditiveModel(commit["target"], commit["mean"], commit["n_rows"], effects)
    return SavedModel(model, tables)


def load_model_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the `notes` saved with the current model, or an empty dict if there is no model."""
    return (CommitLog(spark, path).latest() or {}).get("notes", {})


def _get_table_metadata(table: Lookup) -> dict[str, Any]:
    return {
        "keys": table.keys,
        "n_keys": table.n_keys,
        "schema": table.rows.schema.jsonValue(),
    }


def _load_table(spark: SparkSession, path: str, description: dict[str, Any]) -> Lookup:
    if not FileSystem(spark, path).exists(path):
        raise IncompleteModelError(f"{path} is missing")
    df = spark.read.schema(StructType.fromJson(description["schema"])).parquet(path)
    table = Lookup.measure(df, description["keys"])
    if table.n_keys != description["n_keys"]:
        raise IncompleteModelError(
            f"{path} has {table.n_keys} of {description['n_keys']} rows"
        )
    return table
