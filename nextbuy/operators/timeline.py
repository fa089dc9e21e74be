"""Customer score history (SCD Type 2), with one validity period per customer and scoring run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit

from nextbuy.columns import (
    CUSTOMER_ID_COL,
    PREDICTION_COL,
    SCORE_COL,
    MODEL_VERSION_COL,
)
from nextbuy.functions.scores import predicts_purchase
from nextbuy.functions.time import scoring_run_timestamp


def score_timeline(
    scores: DataFrame, existing_periods: DataFrame | None = None
) -> DataFrame:
    """Build validity periods for the given runs and merge them into any ``existing_periods``.

    ``existing_periods`` need not be the full history: periods that ended before the earliest new
    run are unaffected and may be omitted. The merge is idempotent.
    """
    records = scores.filter(col(CUSTOMER_ID_COL).isNotNull()).select(
        CUSTOMER_ID_COL,
        scoring_run_timestamp().alias("valid_from"),
        MODEL_VERSION_COL,
        SCORE_COL,
        lit(None).cast("double").alias("previous_score"),
    )
    if existing_periods is not None:
        records = records.union(existing_periods.select(records.columns))
    deduplicated = records.groupBy(CUSTOMER_ID_COL, "valid_from").agg(
        *(
            F.max(name).alias(name)
            for name in (MODEL_VERSION_COL, SCORE_COL, "previous_score")
        )
    )
    # After deduplication, a customer has at most one row per run.
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("valid_from")
    return deduplicated.select(
        CUSTOMER_ID_COL,
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
        MODEL_VERSION_COL,
        SCORE_COL,
        predicts_purchase(col(SCORE_COL)).cast("int").alias(PREDICTION_COL),
        coalesce(lag(SCORE_COL).over(customer_window), "previous_score").alias(
            "previous_score"
        ),
    )
