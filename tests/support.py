"""Assertion helpers and pure-Python reference implementations for the tests."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from nextbuy.config import Config
from nextbuy.models.model import BoostedTreeModel

NAN, INF = math.nan, math.inf


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def crash_on_nth_call(call_number: int, function):
    """Wrap ``function`` to raise ``SimulatedCrash`` on call ``call_number`` (1-based)."""
    calls = []

    def wrapper(*args, **options):
        calls.append(None)
        return stop() if len(calls) == call_number else function(*args, **options)

    return wrapper


@contextmanager
def session_options(spark, options: Mapping[str, str]):
    original_options = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def read_records(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def override_input_table(
    config: Config, name: str, sql: str, output_dir: Path
) -> Config:
    """Return a copy of ``config`` with one input replaced by the result of ``sql`` over its inputs."""
    path = output_dir / f"{name}-{len(list(output_dir.iterdir()))}.parquet"
    connect_duckdb(config.data_dir).execute(f"COPY ({sql}) TO '{path}'")
    return replace(config, tables={**config.tables, name: str(path)})


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value + 0.0 for value in row if isinstance(value, float)]
        return non_floats, [f"{value:.7f}" for value in floats], floats

    def collect_sorted(rows: DataFrame | Iterable) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(map(tuple, rows), key=sort_key)

    def approx_if_float(value):
        is_float = isinstance(value, float)
        return (
            pytest.approx(value, rel=1e-9, abs=1e-11, nan_ok=True)
            if is_float
            else value
        )

    assert collect_sorted(actual) == [
        tuple(map(approx_if_float, row)) for row in collect_sorted(expected)
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(pairs: Iterable[tuple[float, int]]) -> float | None:
    """Compute ROC-AUC from (score, label) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [s for s, label in pairs if label == class_label] for class_label in (1, 0)
    )
    concordant = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def reference_sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def reference_feature_vector(model: BoostedTreeModel, row: Mapping) -> list[float]:
    vector = []
    for slot in model.encoder.slots:
        value = row[slot.feature]
        if slot.is_text:
            category = "UNKNOWN" if value is None else value
            vector.append([*slot.categories, category].index(category))
        else:
            vector.append(0.0 if value is None or math.isnan(value) else value)
    return vector


def reference_leaf_index(nodes: list[dict], vector: list[float]) -> int:
    """Traverse a tree's node records and return the index of the leaf that ``vector`` reaches."""
    node_index = 0
    while (node := nodes[node_index])["slot"] is not None:
        node_index = node[
            "left_node" if vector[node["slot"]] < node["threshold"] else "right_node"
        ]
    return node_index


def reference_scores(
    model: BoostedTreeModel, vectors: Iterable[list[float]]
) -> list[float]:
    trees = [tree.to_records() for tree in model.trees]
    return [
        reference_sigmoid(
            model.base_margin
            + sum(t[reference_leaf_index(t, vector)]["weight"] for t in trees)
        )
        for vector in vectors
    ]
