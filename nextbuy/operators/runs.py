"""Compare scoring runs. A run consists of all rows with the same ``scored_at`` string."""

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORED_AT_COL,
    SCORE_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.numeric import zero_if_null
from nextbuy.functions.reshape import explode_records
from nextbuy.functions.time import scoring_run_timestamp
from nextbuy.operators.ranking import DECILES, best_scores, with_tiles
from nextbuy.sources.registry import READY, ModelVersion
from nextbuy.sources.small import collect_small, create_lookup_dataframe

RUN_NO = "run_no"
# Theta sketches retain 2^14 IDs: counts are exact up to that size and within about 1% above it.
_SKETCH_BITS = 14


class RunCalendar:
    """Lookup of the runs in a scores table, numbered chronologically from 0.

    Its size depends on the number of runs, not customers. Shuffling run numbers instead of long
    ``scored_at`` strings also halves the width of most rows.
    """

    def __init__(self, scores_df: DataFrame):
        runs = collect_small(
            scores_df.select(SCORED_AT_COL)
            .distinct()
            .withColumn("run_at", scoring_run_timestamp())
        )
        runs.sort(key=lambda run: (run["run_at"], run[SCORED_AT_COL]))
        self.runs: list[dict[str, Any]] = [
            {RUN_NO: i, **run} for i, run in enumerate(runs)
        ]
        self._frame = create_lookup_dataframe(
            scores_df.sparkSession, self.runs, f"{SCORED_AT_COL} string, {RUN_NO} int"
        )

    def numbered(self, scores_df: DataFrame) -> DataFrame:
        """Replace ``scored_at`` with the run number."""
        return scores_df.join(self._frame, SCORED_AT_COL).drop(SCORED_AT_COL)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the run number with ``scored_at``, as the first column."""
        return df.join(self._frame, RUN_NO).select(
            SCORED_AT_COL, *df.drop(RUN_NO).columns
        )

    def in_both_roles(self, df: DataFrame) -> DataFrame:
        """Emit each row under its own run and, with ``is_earlier`` set, under the next run.

        This pairs consecutive runs for comparison. Each pair is keyed by the later run's number.
        """
        comparison_keys = explode_records(
            {"_later": col(RUN_NO) + offset, "is_earlier": bool(offset)}
            for offset in (0, 1)
        )
        paired_df = (
            df.select("*", comparison_keys)
            .withColumn(RUN_NO, col("_later"))
            .drop("_later")
        )
        return paired_df.filter(col(RUN_NO).between(1, len(self.runs) - 1))


def audit_runs(
    scores_df: DataFrame, list_versions: Callable[[str], Iterable[ModelVersion]]
) -> DataFrame:
    """Report each run's size, model status and count of customers dropped since the previous run."""
    calendar = RunCalendar(scores_df)
    numbered_scores_df = calendar.numbered(scores_df)
    run_stats_df = numbered_scores_df.groupBy(RUN_NO).agg(
        F.max("model_name").alias("model_name"),
        F.max(MODEL_VERSION_COL).alias(MODEL_VERSION_COL),
        count("*").alias("score_rows"),
        count_if(col(CUSTOMER_ID_COL).isNull()).alias("null_id_rows"),
        count_if(col(PREDICTION_COL) == 1).alias("positive_rows"),
        avg(SCORE_COL).alias("mean_score"),
    )
    # The collected set is bounded by the number of runs, regardless of a customer's row count.
    scored_runs = col("attended")
    dropout_runs = array_except(
        transform(scored_runs, lambda run_no: run_no + 1), scored_runs
    )
    customer_counts_df = (
        numbered_scores_df.filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(collect_set(RUN_NO).alias("attended"))
        .select(
            explode_records(
                [
                    {"runs": scored_runs, "lost": False},
                    {"runs": dropout_runs, "lost": True},
                ]
            )
        )
        .select(explode("runs").alias(RUN_NO), "lost")
        .groupBy(RUN_NO)
        .agg(
            count_if(~col("lost")).alias("customers"),
            count_if("lost").alias("lost_customers"),
        )
    )
    model_names = [
        row["model_name"]
        for row in collect_small(scores_df.select("model_name").distinct())
    ]
    statuses_df = create_lookup_dataframe(
        scores_df.sparkSession,
        (vars(version) for name in model_names for version in list_versions(name)),
        f"model_name string, {MODEL_VERSION_COL} bigint, status string",
    )
    report_df = (
        run_stats_df.join(customer_counts_df, RUN_NO, "left")
        .join(statuses_df, ["model_name", MODEL_VERSION_COL], "left")
        .select(
            RUN_NO,
            MODEL_VERSION_COL,
            "status",
            col("status").eqNullSafe(READY).alias("is_ready"),
            *("score_rows", "null_id_rows", "positive_rows", "mean_score"),
            *(
                zero_if_null(name).alias(name)
                for name in ("customers", "lost_customers")
            ),
        )
    )
    return calendar.named(report_df)


def decile_transitions(scores_df: DataFrame) -> DataFrame:
    """Count customers per decile transition between consecutive runs. Decile 0 means not scored."""
    calendar = RunCalendar(scores_df.filter(col(CUSTOMER_ID_COL).isNotNull()))
    best_scores_df = best_scores(calendar.numbered(scores_df), [RUN_NO])
    deciles_df = with_tiles(best_scores_df, [RUN_NO], decile=DECILES)
    is_earlier = col("is_earlier")
    decile = col("decile")
    transitions_df = (
        calendar.in_both_roles(deciles_df)
        .groupBy(RUN_NO, CUSTOMER_ID_COL)
        .agg(
            F.max(when(is_earlier, decile).otherwise(0)).alias("from_decile"),
            F.max(when(~is_earlier, decile).otherwise(0)).alias("to_decile"),
        )
        .groupBy(RUN_NO, "from_decile", "to_decile")
        .agg(count("*").alias("customers"))
    )
    return calendar.named(transitions_df)


def approximate_reach(scores_df: DataFrame) -> DataFrame:
    """Estimate distinct customers flagged per run, and cumulative scored and flagged counts."""
    # Theta sketches ignore empty strings, so hash the ID first.
    customer_hash = when(col(CUSTOMER_ID_COL).isNotNull(), xxhash64(CUSTOMER_ID_COL))
    flagged_customer_hash = when(col(PREDICTION_COL) == 1, customer_hash)
    sketches_df = scores_df.groupBy(SCORED_AT_COL).agg(
        count("*").alias("score_rows"),
        theta_sketch_agg(customer_hash, _SKETCH_BITS).alias("scored"),
        theta_sketch_agg(flagged_customer_hash, _SKETCH_BITS).alias("flagged"),
    )
    # There is now one row per run, so an unpartitioned window is safe.
    window = Window.orderBy(scoring_run_timestamp(), SCORED_AT_COL)
    current_window = window.rowsBetween(0, 0)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    # A union retains exactly the smallest hashes, so its estimate does not depend on row order.
    estimates = (
        theta_sketch_estimate(
            theta_union_agg(sketch_col, _SKETCH_BITS).over(window_spec)
        ).alias(name)
        for name, sketch_col, window_spec in (
            ("run_flagged", "flagged", current_window),
            ("ever_scored", "scored", cumulative_window),
            ("ever_flagged", "flagged", cumulative_window),
        )
    )
    return sketches_df.select(SCORED_AT_COL, "score_rows", *estimates)
