"""Jobs that update stored tables incrementally instead of rebuilding them."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    PREDICTION_COLUMNS,
    SCORE_COL,
)
from nextbuy.functions.names import column
from nextbuy.functions.time import scoring_run_timestamp, utc_now_iso
from nextbuy.operators.changes import (
    CHANGE_ID,
    CHANGED_AT,
    VALIDITY_COLUMNS,
    build_customer_history,
    is_upsert,
    get_latest_changes,
    replace_customers,
    snapshots_as_of,
)
from nextbuy.operators.features import prepare_features
from nextbuy.operators.scoring import build_predictions
from nextbuy.operators.timeline import score_timeline
from nextbuy.plans.preparation import prepare_scoring_features
from nextbuy.sources import schemas
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small, small_frame
from nextbuy.sources.tables import PathTable, compute_digest, compute_fingerprint
from nextbuy.workspace import ConfigSource, Workspace

# Partition value for open-ended periods; it must sort after every timestamp.
_OPEN_PERIOD = "open"
_PERIOD_END = "period_end"
_DAILY_PREDICTIONS_SCHEMA = f"{schemas.PREDICTIONS}, changed boolean, score_date date"


def merge_feature_changes(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Merge the change feed into the scoring feature table.

    Each customer's latest change replaces or deletes all of their rows. The target column is
    dropped because changes have no labels. Overwrites ``scoring_features``, building it first if
    it does not exist.
    """
    workspace = Workspace(spark, setup)
    table = workspace.table("scoring_features")
    stored_df = (
        table.read()
        if table.exists()
        else prepare_scoring_features(spark, workspace.config)
    )
    output_cols = [
        column(name) for name in stored_df.columns if name != workspace.rules.target
    ]
    changes_df = materialize(get_latest_changes(workspace.read("scoring_changes")))
    upserts_df = prepare_features(changes_df.filter(is_upsert()), workspace.rules)
    merged_df = replace_customers(
        stored_df.select(*output_cols), changes_df, upserts_df.select(*output_cols)
    )
    return table.replace(merged_df, cluster_by=CUSTOMER_ID_COL)


def rescore_changed_customers(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Rescore customers upserted in the change feed and drop the scores of deleted customers.

    Updates ``predictions``, initialising it from the published scores if it does not exist.
    The ``rescored`` column flags the new rows.
    """
    workspace = Workspace(spark, setup)
    version, model = workspace.registry.load_pinned()
    table = workspace.table("predictions")
    stored_df = (
        table.read()
        if table.exists()
        else table.replace(workspace.read("published_scores"))
    )
    changes_df = materialize(get_latest_changes(workspace.read("scoring_changes")))
    existing_df = stored_df.select(*PREDICTION_COLUMNS, lit(False).alias("rescored"))
    rescored_df = build_predictions(
        changes_df.filter(is_upsert()), model, version, utc_now_iso()
    )
    return table.replace(
        replace_customers(
            existing_df, changes_df, rescored_df.withColumn("rescored", lit(True))
        )
    )


def backfill_daily_scores(
    spark: SparkSession,
    setup: ConfigSource,
    redo: Sequence[date] = (),
    dates_per_step: int = 7,
) -> DataFrame:
    """Backfill point-in-time scores for each date in the change feed's range.

    Each row version is scored once, regardless of how many days it is valid. Writes
    ``daily_predictions``, partitioned by date, in checkpointed batches that survive a later
    failure. An existing date is recomputed only if it is in ``redo``, or if its inputs (the model,
    the customers or the changes up to that date) have changed. Returns one summary row per date.
    """
    workspace = Workspace(spark, setup)
    version, model = workspace.registry.load_pinned()
    customers_df = workspace.read("scoring_customers")
    changes_df = workspace.read("scoring_changes")
    schema = StructType.fromDDL(_DAILY_PREDICTIONS_SCHEMA)
    table = PartitionedTable(workspace.table("daily_predictions"), schema, "score_date")
    model_key = version.model_name, version.model_version, version.run_id
    input_digests = _input_digests_by_date(
        changes_df, compute_digest(model_key, compute_fingerprint(customers_df))
    )

    checkpoint_path = table.location / "_made_from.json"
    stored_digests = checkpoint_path.read_json(default={})
    pending_dates = [
        day
        for day in input_digests
        if day in redo or stored_digests.get(str(day)) != input_digests[day]
    ]
    if pending_dates:
        history_df = build_customer_history(customers_df, changes_df)
        scored_df = materialize(
            build_predictions(
                history_df, model, version, utc_now_iso(), keep=VALIDITY_COLUMNS
            )
        )
        for batch in batched(pending_dates, dates_per_step):
            partitions = list(map(str, batch))
            checkpoint_path.write_json(stored_digests | dict.fromkeys(partitions))
            table.overwrite(snapshots_as_of(scored_df, batch), partitions)
            stored_digests |= {str(day): input_digests[day] for day in batch}
            checkpoint_path.write_json(stored_digests)

    summary_df = table.read().groupBy("score_date").agg(*_daily_summary_aggregates())
    calendar_df = small_frame(
        spark, ({"score_date": day} for day in input_digests), "score_date date"
    )
    count_cols = ["score_rows", "changed_rows", "positive_rows"]
    return calendar_df.join(summary_df, "score_date", "left").fillna(0, count_cols)


def archive_published_scores(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Add the published run to each customer's score timeline before a new run replaces it.

    Updates ``score_timeline``, initialising it from the score history if it does not exist. It is
    partitioned by ``period_end``, so periods closed before the published run are not rewritten.
    """
    workspace = Workspace(spark, setup)
    published_df = workspace.read("published_scores")

    def build_timeline(
        scores_df: DataFrame, periods_df: DataFrame | None = None
    ) -> DataFrame:
        period_end = coalesce(
            _format_partition_timestamp(col("valid_to")), lit(_OPEN_PERIOD)
        )
        return score_timeline(scores_df, periods_df).withColumn(_PERIOD_END, period_end)

    table = PartitionedTable(
        workspace.table("score_timeline"),
        build_timeline(published_df).schema,
        _PERIOD_END,
    )
    table.recover()
    if not table.partitions():
        history_df = build_timeline(workspace.read("score_history"))
        PathTable(table.location).replace(history_df, partition_by=_PERIOD_END)
    min_period_end = (
        published_df.agg(
            _format_partition_timestamp(F.min(scoring_run_timestamp()))
        ).first()[0]
        or _OPEN_PERIOD
    )
    affected_partitions = [
        name for name in table.partitions() if name >= min_period_end
    ]
    table.update(
        build_timeline(published_df, table.read(affected_partitions)),
        affected_partitions,
    )
    return table.read().drop(_PERIOD_END)


def _input_digests_by_date(changes_df: DataFrame, start: str) -> dict[date, str]:
    """Map each date in the feed's range to a cumulative digest of the changes through that date."""
    change_ids_df = changes_df.select(
        col(CHANGED_AT).cast("date").alias("day"), CHANGE_ID
    ).distinct()
    checksum = F.sum(xxhash64(CHANGE_ID).cast("decimal(38,0)")).alias("total")
    checksums = {
        row["day"]: row["total"]
        for row in collect_small(change_ids_df.groupBy("day").agg(checksum))
    }
    digests, running_digest = {}, start
    for offset in range((max(checksums) - min(checksums)).days + 1 if checksums else 0):
        day = min(checksums) + timedelta(days=offset)
        digests[day] = running_digest = compute_digest(
            running_digest, checksums.get(day)
        )
    return digests


def _daily_summary_aggregates() -> list[Column]:
    return [
        count("*").alias("score_rows"),
        count_if("changed").alias("changed_rows"),
        F.sum(PREDICTION_COL).alias("positive_rows"),
        avg(SCORE_COL).alias("mean_score"),
    ]


def _format_partition_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a path-safe string that sorts chronologically."""
    return translate(timestamp.cast("string"), " :", "T")
