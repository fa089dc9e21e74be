"""Streaming jobs that join incoming purchases to predictions."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    HORIZON_DAYS,
    PREDICTION_COL,
    SCORED_AT_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.time import timestamp_ntz_literal, scoring_run_timestamp
from nextbuy.operators.lift import with_lift
from nextbuy.operators.outcomes import (
    PURCHASE_ID,
    PURCHASED_AT,
    as_spend,
    bought_within_horizon,
)
from nextbuy.operators.ranking import DECILES, best_scores, with_tiles
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources import schemas
from nextbuy.sources.files import Location
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small, small_frame
from nextbuy.sources.tables import PathTable
from nextbuy.streaming.runner import (
    create_foreach_batch_writer,
    deduplicate_stream,
    read_stream,
    run_streams,
)
from nextbuy.streaming.sinks import DatePartitionedLog
from nextbuy.workspace import ConfigSource, Workspace

_CONVERSIONS_SCHEMA = """
    scored_at string, purchase_id bigint, customer_id string, model_version bigint,
    purchased_at timestamp_ntz, amount decimal(12,2)
"""
_DECILE_TOTALS_SCHEMA = "bucket int, total bigint, buyers bigint, spend decimal(22,2)"


def stream_conversions(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Append purchases made within 30 days of a positive prediction to ``conversions``.

    Either side may arrive first, so both are persisted in ``conversion_inputs``. A stream-stream
    join would hold every purchase in state, and a hot key such as a walk-in account would skew one
    state partition. All three tables are partitioned by ``day`` and ``batch``.
    """
    workspace = Workspace(spark, setup)
    positive_predictions = (
        read_stream(workspace, "score_history", schemas.PREDICTIONS)
        .filter(col(PREDICTION_COL) == 1)
        .select(
            SCORED_AT_COL,
            CUSTOMER_ID_COL,
            MODEL_VERSION_COL,
            scoring_run_timestamp().alias("run_at"),
        )
    )
    purchases = read_stream(workspace, "purchases", schemas.PURCHASES)
    events = positive_predictions.unionByName(
        purchases, allowMissingColumns=True
    ).dropna(subset=CUSTOMER_ID_COL)
    inputs_dir = workspace.folder("conversion_inputs")
    prediction_log = DatePartitionedLog(
        inputs_dir / "predictions", positive_predictions.schema, "run_at"
    )
    purchase_log = DatePartitionedLog(
        inputs_dir / "purchases", purchases.schema, PURCHASED_AT
    )
    schema = StructType.fromDDL(_CONVERSIONS_SCHEMA)
    conversion_log = DatePartitionedLog(
        workspace.table("conversions"), schema, PURCHASED_AT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_predictions = batch_df.dropna(subset="run_at")
        new_purchases = batch_df.dropna(subset=PURCHASED_AT)
        prediction_log.append(new_predictions, batch_id)
        purchase_log.append(new_purchases, batch_id)

        # A match is emitted in the micro-batch where its second side arrives. Read only the date
        # partitions that can contain the other side.
        purchase_dates = _collect_distinct_dates(new_purchases, PURCHASED_AT)
        horizon_dates = _expand_dates_by_horizon(
            _collect_distinct_dates(new_predictions, "run_at"), 1
        )
        prior_predictions = prediction_log.read(
            _expand_dates_by_horizon(purchase_dates, -1), before=batch_id
        )
        matches = attribute_purchases(
            new_predictions, purchase_log.read(horizon_dates)
        ).union(attribute_purchases(prior_predictions, new_purchases))
        existing_conversions = conversion_log.read(
            purchase_dates | horizon_dates, before=batch_id
        )
        conversion_log.append(
            matches.distinct().join(
                existing_conversions, [SCORED_AT_COL, PURCHASE_ID], "left_anti"
            ),
            batch_id,
        )

    run_streams(
        workspace, {"conversions": create_foreach_batch_writer(events, process_batch)}
    )
    return conversion_log.read()


def stream_observed_lift(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Maintain ``live_lift``, the published run's decile lift based on purchases to date.

    Deciles and checkpoints are stored per scoring run, so restarting after a new run starts fresh
    totals. Purchases and buyers are deduplicated in streaming state, so each micro-batch only
    increments the running totals.
    """
    workspace = Workspace(spark, setup)
    published_scores = workspace.read("published_scores")
    lift_table = workspace.table("live_lift")
    run_at = (
        published_scores.agg(F.min(scoring_run_timestamp())).first()[0] or datetime.min
    )
    stream_name = f"live_lift_runs/{run_at:%Y%m%dT%H%M%S.%f}"
    deciles_table = PathTable(workspace.output / stream_name / "deciles")
    if not deciles_table.exists():
        ranked_scores = with_tiles(best_scores(published_scores), bucket=DECILES)
        deciles_table.replace(ranked_scores.select(CUSTOMER_ID_COL, "bucket"))
    customer_deciles = deciles_table.read()
    totals_store = _DecileTotalsStore(
        workspace.checkpoint(stream_name) / "tallies.json", customer_deciles
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = count("first_purchase").alias("buyers"), as_spend(F.sum("amount"))
        # Materialize first to fully consume the batch and give the planner its actual size.
        increments = materialize(
            batch_df.groupBy(CUSTOMER_ID_COL).agg(*agg_exprs)
        ).join(customer_deciles, CUSTOMER_ID_COL)
        totals_store.add(increments, batch_id)
        lift_table.replace(totals_store.lift())

    lift_table.replace(totals_store.lift())
    purchases = read_stream(workspace, "purchases", schemas.PURCHASES)
    eligible_purchases = purchases.filter(
        bought_within_horizon(timestamp_ntz_literal(run_at))
    ).dropna(subset=CUSTOMER_ID_COL)
    buyers = deduplicate_stream(
        eligible_purchases.select(CUSTOMER_ID_COL, lit(True).alias("first_purchase")),
        CUSTOMER_ID_COL,
    )
    events = deduplicate_stream(eligible_purchases, PURCHASE_ID).unionByName(
        buyers, allowMissingColumns=True
    )
    run_streams(
        workspace, {stream_name: create_foreach_batch_writer(events, process_batch)}
    )
    return lift_table.read()


def attribute_purchases(predictions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join each purchase to the customer's positive predictions from the preceding 30 days."""
    distinct_predictions = predictions.select(
        SCORED_AT_COL, CUSTOMER_ID_COL, MODEL_VERSION_COL, "run_at"
    ).distinct()
    purchase_events = purchases.select(
        PURCHASE_ID, CUSTOMER_ID_COL, PURCHASED_AT, "amount"
    )
    is_within_horizon = bought_within_horizon(col("run_at"))
    return salted_lookup_join(
        purchase_events,
        distinct_predictions,
        [CUSTOMER_ID_COL],
        condition=is_within_horizon,
    ).drop("run_at")


class _DecileTotalsStore:
    """Persists per-decile customer, buyer and spend totals with the last applied batch id."""

    def __init__(self, state_file: Location, buckets: DataFrame):
        self._saved = state_file
        if not state_file.exists():
            decile_sizes = collect_small(
                buckets.groupBy("bucket").agg(count("*").alias("total"))
            )
            deciles = {
                row["bucket"]: row | {"buyers": 0, "spend": "0"} for row in decile_sizes
            }
            state_file.write_json({"batch": -1, "deciles": deciles})

    def add(self, customers: DataFrame, batch_id: int) -> None:
        """Add a batch's ``buyers`` and ``spend`` to the decile totals, unless already applied."""
        state = self._saved.read_json()
        if batch_id > state["batch"]:
            agg_exprs = (F.sum(name).alias(name) for name in ("buyers", "spend"))
            for increment in collect_small(customers.groupBy("bucket").agg(*agg_exprs)):
                decile = state["deciles"][str(increment["bucket"])]
                decile["buyers"] += increment["buyers"]
                decile["spend"] = str(Decimal(decile["spend"]) + increment["spend"])
            self._saved.write_json(state | {"batch": batch_id})

    def lift(self) -> DataFrame:
        """Compute each decile's lift from the current totals."""
        deciles = self._saved.read_json()["deciles"].values()
        records = (decile | {"spend": Decimal(decile["spend"])} for decile in deciles)
        totals = small_frame(self._saved.spark, records, _DECILE_TOTALS_SCHEMA)
        return with_lift(totals, "buyers").drop("baseline")


def _collect_distinct_dates(rows: DataFrame, time_column: str) -> set[date]:
    distinct_dates = rows.select(col(time_column).cast("date").alias("day")).distinct()
    return {row["day"] for row in collect_small(distinct_dates)}


def _expand_dates_by_horizon(days: Iterable[date], direction: int) -> set[date]:
    """Return the given dates plus the 30 days after (``direction=1``) or before (``-1``) each."""
    return {
        day + timedelta(direction * offset)
        for day in days
        for offset in range(HORIZON_DAYS + 1)
    }
