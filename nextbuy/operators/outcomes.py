"""Evaluate scores against actual purchases.

Purchases are either aggregated per customer before being joined to scores, or use a salted join.
This prevents skew from hot keys, such as a walk-in account with a third of all purchases.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    get,
    greatest,
    lit,
    trunc,
)

from nextbuy.columns import CUSTOMER_ID_COL, HORIZON_DAYS, LABEL_COL, SCORE_COL
from nextbuy.functions.numeric import zero_if_null
from nextbuy.functions.scores import score_bin
from nextbuy.functions.time import days, timestamp_ntz_literal
from nextbuy.operators.lift import with_lift
from nextbuy.operators.metrics import classification_metrics
from nextbuy.operators.ranking import DECILES, best_scores, with_tiles
from nextbuy.operators.runs import RUN_NO, RunCalendar
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.operators.timeline import score_timeline
from nextbuy.sources.small import create_lookup_dataframe

PURCHASE_ID = "purchase_id"
PURCHASED_AT = "purchased_at"

_WINDOW_KEY_SCHEMA = f"{RUN_NO} int, age_days int"


def as_spend(amount: Column | str) -> Column:
    """Cast a total amount to a decimal ``spend`` column, replacing null with 0."""
    return zero_if_null(amount).cast("decimal(22,2)").alias("spend")


def bought_within_horizon(start: Column) -> Column:
    """Return true for purchases made at or after ``start`` and less than 30 days later."""
    return (start <= col(PURCHASED_AT)) & (
        col(PURCHASED_AT) < start + days(HORIZON_DAYS)
    )


def deduplicate_purchases(purchases_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate purchases. Redelivered records are exact duplicates."""
    return purchases_df.select(
        PURCHASE_ID, CUSTOMER_ID_COL, PURCHASED_AT, "amount", *extra_cols
    ).distinct()


def run_outcomes(scores_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Return the highest score and the next 30 days' purchase totals per run and customer."""
    calendar = RunCalendar(scores_df)
    purchase_stats_df = (
        _join_purchases_to_windows(
            deduplicate_purchases(purchases_df), _build_outcome_windows(calendar)
        )
        .groupBy(RUN_NO, CUSTOMER_ID_COL)
        .agg(
            count("*").alias("purchase_count"),
            F.sum("amount").alias("spend"),
            F.min(PURCHASED_AT).alias("first_purchase_at"),
        )
    )
    best_scores_df = best_scores(calendar.numbered(scores_df), [RUN_NO])
    outcomes_df = best_scores_df.join(
        purchase_stats_df, [RUN_NO, CUSTOMER_ID_COL], "left"
    ).select(
        RUN_NO,
        CUSTOMER_ID_COL,
        SCORE_COL,
        col("purchase_count").isNotNull().cast("int").alias("purchased"),
        zero_if_null("purchase_count").alias("purchase_count"),
        as_spend("spend"),
        "first_purchase_at",
    )
    return calendar.named(outcomes_df)


def lift_by_run(scores_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Compute decile lift per run, counting a purchase within 30 days as a conversion."""
    calendar = RunCalendar(scores_df)
    labelled_df = _label_by_window(
        calendar.numbered(scores_df), purchases_df, _build_outcome_windows(calendar)
    )
    buckets_df = (
        with_tiles(labelled_df.drop("age_days"), [RUN_NO], bucket=DECILES)
        .groupBy(RUN_NO, "bucket")
        .agg(count("*").alias("total"), F.sum(LABEL_COL).alias("buyers"))
    )
    return calendar.named(with_lift(buckets_df, "buyers", [RUN_NO]))


def score_decay_by_run(
    scores_df: DataFrame, purchases_df: DataFrame, score_ages: Sequence[int]
) -> DataFrame:
    """Evaluate each run against 30-day windows starting ``score_ages`` days after the run.

    Windows that end after the latest purchase are incomplete and are excluded.
    """
    calendar = RunCalendar(scores_df)
    data_cutoff = latest_purchase_time(purchases_df) or datetime.min
    windows = [
        window
        for window in _build_outcome_windows(calendar, score_ages)
        if window["end"] <= data_cutoff
    ]
    labelled_df = _label_by_window(calendar.numbered(scores_df), purchases_df, windows)
    report_df = classification_metrics(labelled_df, [RUN_NO, "age_days"]).select(
        RUN_NO,
        "age_days",
        col("row_count").alias("customers"),
        col("positives").alias("buyers"),
        "roc_auc",
        col("precision").alias("precision_value"),
        col("recall").alias("recall_value"),
    )
    return calendar.named(report_df)


def monthly_spend_by_score(scores_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Aggregate purchases by month and the buyer's score bin at purchase time (-1 if unscored)."""
    score_periods_df = score_timeline(scores_df).select(
        CUSTOMER_ID_COL,
        "valid_from",
        "valid_to",
        score_bin(col(SCORE_COL)).alias("score_bin"),
    )
    purchased_at = col(PURCHASED_AT)
    valid_to = col("valid_to")
    in_period = (col("valid_from") <= purchased_at) & (
        valid_to.isNull() | (purchased_at < valid_to)
    )
    hot_keys = detect_hot_keys(purchases_df, [CUSTOMER_ID_COL])
    return (
        salted_lookup_join(
            deduplicate_purchases(purchases_df),
            score_periods_df,
            [CUSTOMER_ID_COL],
            "left",
            in_period,
            hot_keys,
        )
        .groupBy(
            trunc(purchased_at.cast("date"), "month").alias("purchase_month"),
            coalesce("score_bin", lit(-1)).alias("score_bin"),
        )
        .agg(
            count("*").alias("purchase_count"),
            count_distinct(CUSTOMER_ID_COL).alias("buyers"),
            as_spend(F.sum("amount")),
        )
    )


def latest_purchase_time(purchases_df: DataFrame) -> datetime | None:
    """Return the latest purchase timestamp, or None if there are no purchases."""
    return purchases_df.agg(F.max(PURCHASED_AT)).first()[0]


def with_current_recency(customers_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Refresh the recency columns as of ``as_of_date``, the day after the latest purchase overall."""
    data_cutoff = latest_purchase_time(purchases_df)
    as_of_date = lit(data_cutoff and data_cutoff.date() + timedelta(days=1)).cast(
        "date"
    )
    latest_df = purchases_df.groupBy(CUSTOMER_ID_COL).agg(
        F.max(PURCHASED_AT).cast("date").alias("_latest")
    )
    last_purchase_date = greatest("last_purchase_date", "_latest")
    recency_cols = {
        "as_of_date": as_of_date,
        "last_purchase_date": last_purchase_date,
        "days_since_last_purchase": datediff(as_of_date, last_purchase_date),
    }
    return (
        salted_lookup_join(customers_df, latest_df, [CUSTOMER_ID_COL], "left")
        .withColumns(recency_cols)
        .drop("_latest")
    )


def _build_outcome_windows(
    calendar: RunCalendar, score_ages: Sequence[int] = (0,)
) -> list[dict]:
    return [
        {
            RUN_NO: run[RUN_NO],
            "age_days": age,
            "start": run["run_at"] + timedelta(days=age),
            "end": run["run_at"] + timedelta(days=age + HORIZON_DAYS),
        }
        for run in calendar.runs
        for age in score_ages
    ]


def _join_purchases_to_windows(
    purchases_df: DataFrame, windows: Sequence[dict]
) -> DataFrame:
    """Match purchases with a customer ID to every window containing them, via an equi-join on day."""
    window_days_df = create_lookup_dataframe(
        purchases_df.sparkSession,
        (
            {**window, "day": window["start"].date() + timedelta(days=offset)}
            for window in windows
            for offset in range(HORIZON_DAYS + 1)
        ),
        f"{_WINDOW_KEY_SCHEMA}, start timestamp_ntz, end timestamp_ntz, day date",
    )
    purchased_at = col(PURCHASED_AT)
    if windows:
        # Redundant with the join condition, but enables predicate pushdown and file skipping.
        min_start = min(w["start"] for w in windows)
        max_end = max(w["end"] for w in windows)
        purchases_df = purchases_df.filter(
            purchased_at.between(
                timestamp_ntz_literal(min_start), timestamp_ntz_literal(max_end)
            )
        )
    join_conditions = [
        purchased_at.cast("date") == col("day"),
        col("start") <= purchased_at,
        purchased_at < col("end"),
    ]
    return purchases_df.filter(col(CUSTOMER_ID_COL).isNotNull()).join(
        window_days_df, join_conditions
    )


def _label_by_window(
    numbered_scores_df: DataFrame, purchases_df: DataFrame, windows: Sequence[dict]
) -> DataFrame:
    """Return one row per run, customer and window, labelled 1 if the customer purchased in it."""
    score_ages = sorted({window["age_days"] for window in windows})
    purchase_flags = (bool_or(col("age_days") == age) for age in score_ages)
    buyers_df = (
        _join_purchases_to_windows(purchases_df, windows)
        .groupBy(RUN_NO, CUSTOMER_ID_COL)
        .agg(array(*purchase_flags).cast("array<int>").alias("bought"))
    )
    run_windows_df = create_lookup_dataframe(
        purchases_df.sparkSession,
        (
            {**window, "age_no": score_ages.index(window["age_days"])}
            for window in windows
        ),
        f"{_WINDOW_KEY_SCHEMA}, age_no int",
    )
    # Both sides are already partitioned by run and customer, so this join needs no shuffle.
    customers_df = best_scores(numbered_scores_df, [RUN_NO]).join(
        buyers_df, [RUN_NO, CUSTOMER_ID_COL], "left"
    )
    label = zero_if_null(get("bought", "age_no")).alias(LABEL_COL)
    return customers_df.join(run_windows_df, RUN_NO).select(
        RUN_NO, "age_days", CUSTOMER_ID_COL, SCORE_COL, label
    )
