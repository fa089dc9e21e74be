"""Streaming jobs that process the customer change feed.

Scoring jobs load the pinned model once at startup and fail fast if it is not ready.
They score before deduplicating, so that only narrow rows are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, struct, when
from pyspark.sql.types import StructType

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORE_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.fill import is_missing
from nextbuy.functions.scores import predicts_purchase
from nextbuy.functions.time import truncate_to_hour
from nextbuy.models.encoder import FeatureEncoder
from nextbuy.operators.changes import (
    CHANGE_ID,
    CHANGE_ORDER,
    CHANGE_TYPE,
    CHANGED_AT,
    is_upsert,
)
from nextbuy.operators.features import prepare_features
from nextbuy.operators.scoring import score, with_predicted_label
from nextbuy.operators.vocabulary import with_category_indices
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.streaming.history import ChangeHistory
from nextbuy.streaming.runner import (
    append_streams,
    resolve_bucket_count,
    create_foreach_batch_writer,
    deduplicate_stream,
    read_stream,
    run_streams,
)
from nextbuy.streaming.sinks import DAY, ID_BUCKET, id_bucket
from nextbuy.workspace import ConfigSource, Workspace

# A change is late if it is received more than this long after its event time.
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_SCORED_CHANGE_COLUMNS = (
    CHANGE_ID,
    CUSTOMER_ID_COL,
    CHANGED_AT,
    SCORE_COL,
    PREDICTION_COL,
)
_LABEL_FLIPS_SCHEMA = f"""
    change_id bigint, customer_id string, changed_at timestamp_ntz, previous_score double,
    propensity_score double, propensity_label int, {DAY} date
"""


def stream_prepare_features(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Apply the batch feature preparation rules to each upsert and append it to ``feature_log``.

    Changes with a null customer id cannot be applied and are routed to ``quarantined_changes``.
    """
    workspace = Workspace(spark, setup)
    changes = read_stream(workspace, "scoring_changes", workspace.config.change_schema)
    has_customer_id = col(CUSTOMER_ID_COL).isNotNull()
    upserts = changes.filter(has_customer_id & is_upsert()).drop(
        CHANGE_TYPE, "received_at"
    )
    features = deduplicate_stream(prepare_features(upserts, workspace.rules), CHANGE_ID)
    quarantined_changes = deduplicate_stream(
        changes.filter(~has_customer_id), CHANGE_ID
    )
    append_streams(
        workspace, {"feature_log": features, "quarantined_changes": quarantined_changes}
    )
    return workspace.table("feature_log").read(features.schema)


def stream_score_changes(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Score upserts, deduplicate them by change id and append the results to ``score_log``."""
    workspace = Workspace(spark, setup)
    changes, _ = _score_change_stream(workspace)
    scores = deduplicate_stream(
        changes.filter(is_upsert()).select(*_SCORED_CHANGE_COLUMNS, MODEL_VERSION_COL),
        CHANGE_ID,
    )
    append_streams(workspace, {"score_log": scores})
    return workspace.table("score_log").read(scores.schema)


def stream_current_predictions(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Upsert the score from each customer's latest change into ``live_predictions``.

    Deletes stay in streaming state as tombstones, so an older, late-arriving upsert cannot restore
    a deleted customer. The table is partitioned by ``id_bucket``, and each micro-batch rewrites
    only the affected buckets.
    """
    workspace = Workspace(spark, setup)
    changes, _ = _score_change_stream(workspace)
    latest_change = F.max(
        struct(*CHANGE_ORDER, SCORE_COL, PREDICTION_COL, MODEL_VERSION_COL)
    )
    updates = (
        changes.filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(latest_change.alias("newest"))
        .select(CUSTOMER_ID_COL, "newest.*")
        .select(
            CUSTOMER_ID_COL,
            CHANGE_ID,
            CHANGED_AT,
            SCORE_COL,
            PREDICTION_COL,
            MODEL_VERSION_COL,
        )
        .withColumn(
            ID_BUCKET, id_bucket(resolve_bucket_count(workspace, "live_predictions"))
        )
    )
    table = PartitionedTable(
        workspace.table("live_predictions"), updates.schema, ID_BUCKET
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, [CUSTOMER_ID_COL], deleted=col(SCORE_COL).isNull())

    run_streams(
        workspace,
        {"live_predictions": create_foreach_batch_writer(updates, process_batch)},
    )
    return table.read().drop(ID_BUCKET)


def stream_label_flips(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Maintain ``label_flips``, the changes that flipped a customer's predicted label.

    The table is partitioned by ``day``. A late change can fall between any two existing changes, so
    all scored changes are retained in ``flip_inputs``. Storing them in tables instead of
    per-customer streaming state lets the job scale to hot keys.
    """
    workspace = Workspace(spark, setup)
    changes, _ = _score_change_stream(workspace)
    scores = deduplicate_stream(
        changes.dropna(subset=CUSTOMER_ID_COL).select(*_SCORED_CHANGE_COLUMNS),
        CHANGE_ID,
    )
    scores = scores.select(
        CUSTOMER_ID_COL,
        struct(*CHANGE_ORDER, SCORE_COL, PREDICTION_COL).alias("change"),
    )
    change_schema = scores.schema["change"].dataType
    num_buckets = resolve_bucket_count(workspace, "label_flips")
    history = ChangeHistory(workspace.folder("flip_inputs"), change_schema, num_buckets)
    table = PartitionedTable(
        workspace.table("label_flips"), StructType.fromDDL(_LABEL_FLIPS_SCHEMA), DAY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = flip_updates(history.add(batch_df, batch_id))
        table.upsert(updates, [CHANGE_ID], deleted=~col("is_flip"))

    run_streams(
        workspace, {"label_flips": create_foreach_batch_writer(scores, process_batch)}
    )
    return table.read().drop(DAY)


def stream_scoring_monitor(spark: SparkSession, setup: ConfigSource) -> DataFrame:
    """Maintain hourly volume, data quality and mean score metrics in ``scoring_monitor``.

    Changes are aggregated by event time, so a late change updates a past hour. The table is
    partitioned by ``day``.
    """
    workspace = Workspace(spark, setup)
    changes, encoder = _score_change_stream(workspace)
    hourly_metrics = compute_hourly_metrics(changes, encoder).withColumn(
        DAY, col("hour_start").cast("date")
    )
    table = PartitionedTable(
        workspace.table("scoring_monitor"), hourly_metrics.schema, DAY
    )
    writer = create_foreach_batch_writer(
        hourly_metrics, lambda batch_df, _: table.upsert(batch_df, ["hour_start"])
    )
    run_streams(workspace, {"scoring_monitor": writer})
    return table.read().drop(DAY)


def flip_updates(links: DataFrame) -> DataFrame:
    """Derive label flip upserts and deletes from new links between consecutive scored changes.

    Rows where ``is_flip`` is false are deletes. A new change may be a flip itself, and it also
    causes the following change to be re-evaluated.
    """
    is_flip = coalesce(
        col("change")[PREDICTION_COL] != col("previous")[PREDICTION_COL], lit(False)
    )
    return links.filter(is_flip | ~col("is_new")).select(
        CUSTOMER_ID_COL,
        "change.*",
        col("previous")[SCORE_COL].alias("previous_score"),
        col("change")[CHANGED_AT].cast("date").alias(DAY),
        is_flip.alias("is_flip"),
    )


def compute_hourly_metrics(
    scored_changes: DataFrame, encoder: FeatureEncoder
) -> DataFrame:
    """Aggregate distinct changes by hour: volume, lateness, imputed/unseen values and scores."""

    def count_upsert_matches(conditions: list[Column]) -> Column:
        count = sum((condition.cast("int") for condition in conditions), lit(0))
        return when(is_upsert(), count).otherwise(0)

    schema = scored_changes.schema
    change_metrics = with_category_indices(scored_changes, encoder).select(
        CHANGE_ID,
        SCORE_COL,
        truncate_to_hour(col(CHANGED_AT)).alias("hour_start"),
        is_upsert().alias("is_upsert"),
        (col("received_at") > col(CHANGED_AT) + expr(LATENESS_THRESHOLD)).alias(
            "is_late"
        ),
        count_upsert_matches(
            [is_missing(schema[feature]) for feature in encoder.features]
        ).alias("filled"),
        count_upsert_matches([slot.is_unseen() for slot in encoder.text_slots]).alias(
            "unseen"
        ),
    )
    return (
        deduplicate_stream(change_metrics, CHANGE_ID)
        .groupBy("hour_start")
        .agg(
            count_if("is_upsert").alias("upserts"),
            count_if(~col("is_upsert")).alias("deletes"),
            count_if("is_late").alias("late_changes"),
            F.sum("filled").alias("filled_values"),
            F.sum("unseen").alias("unseen_values"),
            count_if(predicts_purchase(col(SCORE_COL))).alias("positive_rows"),
            avg(SCORE_COL).alias("mean_score"),
        )
    )


def _score_change_stream(workspace: Workspace) -> tuple[DataFrame, FeatureEncoder]:
    """Return the change stream scored by the pinned model (null for deletes) and its encoder."""
    version, model = workspace.registry.load_pinned()
    changes = read_stream(workspace, "scoring_changes", workspace.config.change_schema)
    scored_changes = with_category_indices(changes, model.encoder).withColumns(
        {
            SCORE_COL: when(is_upsert(), score(model)),
            MODEL_VERSION_COL: lit(version.model_version).cast("bigint"),
        }
    )
    return with_predicted_label(scored_changes), model.encoder
