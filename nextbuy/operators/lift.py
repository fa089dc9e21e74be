"""Lift and cumulative gains: conversion by score bucket relative to the overall rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    FUTURE_SPEND_COL,
    LABEL_COL,
    PREDICTION_COL,
    SCORE_COL,
)
from nextbuy.functions.buckets import bucketize, ntile_from_rank
from nextbuy.functions.numeric import zero_if_null
from nextbuy.functions.reshape import explode_records
from nextbuy.operators.ordering import with_running_totals
from nextbuy.operators.ranking import (
    DECILES,
    PERCENTILES,
    ranking_order,
    best_scores,
    with_best_score,
    with_tiles,
)
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize


def with_lift(
    buckets: DataFrame, positives_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``baseline``, ``actual_cvr`` and ``lift``. Expects one row per bucket with a ``total``."""
    window = Window.partitionBy(*partition_cols)
    rates = {
        "baseline": try_divide(
            F.sum(positives_col).over(window), F.sum("total").over(window)
        ),
        "actual_cvr": try_divide(positives_col, "total"),
    }
    return buckets.withColumns(rates).withColumn(
        "lift", try_divide("actual_cvr", "baseline")
    )


def lift_report(
    customers_df: DataFrame,
    predictions_df: DataFrame,
    is_converted: Column,
    buckets: int = DECILES,
) -> DataFrame:
    """Compute lift per score bucket, where ``is_converted`` marks the customer rows that convert.

    Buckets are n-tiles of ``customers_df LEFT JOIN predictions_df``: duplicate ids fan out, and
    unscored rows rank last. Each bucket then counts its distinct scored ids. The join is never
    materialized; all rows with the same id and score form one *span* of consecutive ranks.
    """
    spans_df = _spans(customers_df, predictions_df, is_converted)
    ranked_df = with_running_totals(spans_df, [], ranking_order(), ["places"])
    rank_offset = col("running_places") - col("places")

    def get_bucket(rank_in_span: Column | int) -> Column:
        return ntile_from_rank(rank_offset + rank_in_span, col("total_places"), buckets)

    # Converted rows rank first within a span.
    converted_count = col("converting_places")
    count_conditions = {
        "num_positive_actual": (converted_count > 0)
        & (col("bucket") <= get_bucket(converted_count)),
        "total": col(SCORE_COL).isNotNull(),
        "num_positive_predicted": col("predicted"),
    }
    # Only ids with multiple spans need deduplicating within a bucket. The rest are counted directly.
    count_cap = when(col("repeated_id").isNotNull(), 1)
    counts_df = (
        ranked_df.withColumn(
            "bucket", explode(sequence(get_bucket(1), get_bucket(col("places"))))
        )
        .groupBy(
            "bucket",
            when(col("several_scores"), col(CUSTOMER_ID_COL)).alias("repeated_id"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumns({name: least(name, count_cap) for name in count_conditions})
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    # An unpartitioned window is safe here: there is only one row per bucket.
    global_window = Window.partitionBy()
    totals = {
        "positive_actual_total": F.sum("num_positive_actual").over(global_window),
        "total_": F.sum("total").over(global_window),
    }
    return with_lift(counts_df.withColumns(totals), "num_positive_actual").orderBy(
        "bucket"
    )


def _spans(
    customers_df: DataFrame, predictions_df: DataFrame, is_converted: Column
) -> DataFrame:
    """Build one span per customer id and score. Unscored ids get one span with a null score."""
    scores_df = predictions_df.dropna(subset=CUSTOMER_ID_COL).select(
        CUSTOMER_ID_COL, SCORE_COL, PREDICTION_COL
    )
    # Scan each table once. An id's customer rows are aggregated into its null-score group.
    id_score_counts_df = materialize(
        customers_df.select(
            CUSTOMER_ID_COL, coalesce(is_converted, lit(False)).alias("converts")
        )
        .unionByName(scores_df, allowMissingColumns=True)
        .groupBy(CUSTOMER_ID_COL, SCORE_COL)
        .agg(
            count("converts").alias("rows"),
            count_if("converts").alias("converting_rows"),
            count(SCORE_COL).alias("copies"),
            (F.max(PREDICTION_COL) == 1).alias("predicted"),
        )
    ).withColumn("id", struct(CUSTOMER_ID_COL))
    customer_count_cols = ("rows", "converting_rows")
    id_counts_df = (
        id_score_counts_df.groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in customer_count_cols),
            count(SCORE_COL).alias("scores"),
        )
        .filter(col("rows") > 0)
    )
    # Wrapping the join key in a struct makes the join null-safe.
    spans_df = (
        salted_lookup_join(
            id_score_counts_df.drop(*customer_count_cols), id_counts_df, ["id"]
        )
        .filter(col(SCORE_COL).isNotNull() | (col("scores") == 0))
        .withColumn("several_scores", col("scores") > 1)
    )
    return spans_df.select(
        *(CUSTOMER_ID_COL, SCORE_COL, "predicted", "several_scores"),
        (greatest("copies", lit(1)) * col("rows")).alias("places"),
        (col("copies") * col("converting_rows")).alias("converting_places"),
    )


def approximate_lift(
    customers_df: DataFrame,
    predictions_df: DataFrame,
    is_converted: Column,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute decile lift from approximate quantiles, avoiding a sort. Tied scores share a bucket."""
    conversions_df = customers_df.select(
        CUSTOMER_ID_COL, is_converted.alias("converts")
    )
    # Negate scores so that the highest-scoring customers fall in the lowest quantiles.
    scored_df = materialize(
        with_best_score(conversions_df, predictions_df).select(
            (-col(SCORE_COL)).alias("negated"), "converts"
        )
    )
    quantile_levels = [bucket / DECILES for bucket in range(1, DECILES + 1)]
    cutoffs = scored_df.agg(
        percentile_approx("negated", quantile_levels, int(1 / rank_error))
    ).first()[0]
    bucketed_df = scored_df.withColumn(
        "bucket", bucketize(col("negated"), cutoffs or []) + 1
    )

    baseline = try_divide(count_if("converts"), count("*"))
    records = []
    for bucket, cutoff in enumerate(cutoffs or [None] * DECILES, start=1):
        in_bucket = col("bucket") == bucket
        total = count_if(in_bucket)
        converted_count = count_if(in_bucket & col("converts"))
        records.append(
            {
                "bucket": bucket,
                "cutoff": 0.0 - lit(cutoff).cast("double"),
                "total": total,
                "num_positive_actual": converted_count,
                "baseline": baseline,
                "lift": try_divide(try_divide(converted_count, total), baseline),
            }
        )
    return bucketed_df.agg(explode_records(records))


def gains_curve(
    labelled_customers_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compute buyers and spend per score percentile, with cumulative shares and lift."""
    outcomes_df = labelled_customers_df.groupBy(CUSTOMER_ID_COL).agg(
        F.max(LABEL_COL).alias(LABEL_COL),
        F.max(zero_if_null(FUTURE_SPEND_COL)).alias("spend"),
    )
    curve_df = (
        with_tiles(
            outcomes_df.join(best_scores(predictions_df), CUSTOMER_ID_COL),
            percentile=PERCENTILES,
        )
        .groupBy("percentile")
        .agg(
            count("*").alias("customers"),
            F.sum(LABEL_COL).alias("buyers"),
            F.sum("spend").alias("spend"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per percentile.
    cumulative_window = Window.orderBy("percentile")
    global_window = Window.partitionBy()
    source_cols = {
        "customer_share": "customers",
        "buyer_share": "buyers",
        "spend_share": "spend",
    }
    shares = {
        name: try_divide(
            F.sum(source_col).over(cumulative_window),
            F.sum(source_col).over(global_window),
        )
        for name, source_col in source_cols.items()
    }
    lift = try_divide("buyer_share", "customer_share")
    return curve_df.withColumns(shares).withColumn("cumulative_lift", lift)
