"""Per-segment reports. A segment is the customers sharing an imputed value of a string column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from nextbuy.columns import CUSTOMER_ID_COL, LABEL_COL, SCORE_COL
from nextbuy.functions.fill import fill_missing_string
from nextbuy.functions.reshape import explode_records
from nextbuy.functions.scores import predicts_purchase
from nextbuy.operators.lift import with_lift
from nextbuy.operators.metrics import classification_metrics
from nextbuy.operators.ordering import RANK
from nextbuy.operators.ranking import (
    DECILES,
    best_scores,
    top_customers,
    with_best_score,
    with_tiles,
)
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join


def segment_lift(
    customers: DataFrame, predictions: DataFrame, converted: Column, segment_col: str
) -> DataFrame:
    """Compute decile lift per segment, using each segment's own ranking and baseline."""
    scored = _scored_segment_customers(customers, predictions, segment_col, converted)
    counts = (
        with_tiles(scored, [segment_col], bucket=DECILES)
        .groupBy(segment_col, "bucket")
        .agg(
            count("*").alias("total"),
            count_if("converts").alias("num_positive_actual"),
            count_if(predicts_purchase(col(SCORE_COL))).alias("num_positive_predicted"),
        )
    )
    return with_lift(counts, "num_positive_actual", [segment_col])


def campaign_lists(
    customers: DataFrame, predictions: DataFrame, segment_col: str, top_n: int
) -> DataFrame:
    """Return each segment's ``top_n`` customers by score, ranked in ``<segment_col>_rank``."""
    scored = _scored_segment_customers(
        customers, predictions, segment_col, converted=lit(False)
    )
    rank = col(RANK).cast("int").alias(f"{segment_col}_rank")
    return top_customers(scored, [segment_col], top_n).select(
        segment_col, rank, CUSTOMER_ID_COL, SCORE_COL
    )


def metrics_by_segment(
    labelled_customers: DataFrame, predictions: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute classification metrics for each category of the given categorical features."""
    segments = explode_records(
        {"feature": name, "category": fill_missing_string(name)} for name in features
    )
    scored = with_best_score(labelled_customers, predictions).select(
        SCORE_COL, LABEL_COL, segments
    )
    return classification_metrics(scored, ["feature", "category"]).select(
        *("feature", "category", "row_count", "positives", "roc_auc", "accuracy"),
        *(col(name).alias(f"{name}_value") for name in ("precision", "recall", "f1")),
    )


def _scored_segment_customers(
    customers: DataFrame, predictions: DataFrame, segment_col: str, converted: Column
) -> DataFrame:
    """Return one row per segment and scored customer, with ``converts`` if any row converted."""
    segment_customers = customers.groupBy(
        fill_missing_string(segment_col).alias(segment_col), CUSTOMER_ID_COL
    ).agg(bool_or(converted).alias("converts"))
    hot_keys = detect_hot_keys(customers, [CUSTOMER_ID_COL])
    return salted_lookup_join(
        segment_customers, best_scores(predictions), [CUSTOMER_ID_COL], hot=hot_keys
    )
