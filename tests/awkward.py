"""Small test tables with realistic edge cases. All injected data quality issues are synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nextbuy.config import INPUT_TABLES, MODEL_TABLES
from tests.support import INF, NAN, read_records

HOT_CUSTOMER_ID = "C000000000"
# Code-point order differs from UTF-16 order for the last two.
_EDGE_CASE_STRINGS = ["", " ", "UNKNOWN", 'a"b\\c', "é", "é", "～", "\U0001f600"]
_NON_NULLABLE_COLUMNS = {
    *(
        "change_id",
        "change_type",
        "changed_at",
        "received_at",
        "purchase_id",
        "purchased_at",
    ),
    *(
        "model_name",
        "model_version",
        "propensity_label",
        "propensity_score",
        "scored_at",
    ),
    *("contact_id", "contacted_at"),
}


def write_edge_case_tables(source: Path, target: Path) -> Path:
    """Copy the inputs, adding key skew, ties, duplicates, special values and boundary times."""
    rng = random.Random(7)
    scores = read_records(source, "score_history") + read_records(
        source, "published_scores"
    )
    run_times = sorted(
        {datetime.fromisoformat(r["scored_at"]).replace(tzinfo=None) for r in scores}
    )
    for name in INPUT_TABLES:
        filename = f"{name}.parquet"
        if name == "model_vocabularies":
            continue
        if name in MODEL_TABLES:
            shutil.copyfile(source / filename, target / filename)
            continue
        # Inject edge cases before duplicating rows: redelivered feed rows are always identical.
        distinct_rows = {repr(row): row for row in read_records(source, name)}
        rows = [
            _inject_edge_cases(row, rng, run_times) for row in distinct_rows.values()
        ]
        rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
            len(rows) // 10
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(source / filename)),
            target / filename,
        )
    return target


def _inject_edge_cases(
    row: dict, rng: random.Random, run_times: list[datetime]
) -> dict:
    def maybe_replace(column: str, probability: float, values: list) -> None:
        if column in row and rng.random() < probability:
            row[column] = rng.choice(values)

    for column in row:
        if column not in _NON_NULLABLE_COLUMNS:
            maybe_replace(column, 0.03, [None])
    maybe_replace("customer_id", 0.05, _EDGE_CASE_STRINGS)
    maybe_replace("customer_id", 0.3, [HOT_CUSTOMER_ID])
    maybe_replace("region", 0.1, _EDGE_CASE_STRINGS)
    maybe_replace("spend_trend", 0.1, [INF, -INF, NAN, -0.0])
    maybe_replace("synthetic_true_propensity", 0.1, [50.0, 100.0])
    maybe_replace("propensity_score", 0.3, [0.0, 0.3, 0.5, 1.0])
    if "propensity_label" in row:
        row["propensity_label"] = int(row["propensity_score"] > 0.5)
    maybe_replace(
        "changed_at",
        0.2,
        [datetime(2025, 7, 3), datetime(2025, 7, 2, 23, 59, 59, 999999)],
    )
    if "changed_at" in row:
        maybe_replace("received_at", 0.1, [row["changed_at"] + timedelta(hours=1)])
    boundary = rng.choice(run_times) + timedelta(days=rng.choice([0, 30]))
    maybe_replace("purchased_at", 0.1, [boundary, boundary - timedelta(microseconds=1)])
    maybe_replace("contacted_at", 0.1, [boundary, boundary - timedelta(days=30)])
    return row
