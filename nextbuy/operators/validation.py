"""Data quality checks for the inputs and outputs of a scoring run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.functions.names import column
from nextbuy.functions.numeric import is_infinite
from nextbuy.models.encoder import FeatureEncoder
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.sources.scratch import materialize

ACCEPTED = "ok"


def with_validation_status(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Add a ``verdict`` column holding the first status that applies to each row.

    - ``missing_id``: the ID is null or empty.
    - ``conflicting_id``: another row has the same ID but different values.
    - ``infinite_feature``: a numeric feature used by the model is infinite.
    - ``repeat``: the row is an exact duplicate of an earlier row.
    - ``ok``: none of the above. At most one row is accepted per ID.
    """
    encoder.check(df.schema)
    # Row IDs select one row among exact duplicates without shuffling them to the same partition.
    with_row_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    hot_keys = detect_hot_keys(with_row_ids, [CUSTOMER_ID_COL])
    duplicate_ids = materialize(
        with_row_ids.groupBy(CUSTOMER_ID_COL)
        .count()
        .filter(col("count") > 1)
        .select(CUSTOMER_ID_COL)
    )
    row_struct = struct(*map(column, df.columns))
    duplicate_summary = materialize(
        salted_lookup_join(
            with_row_ids, duplicate_ids, [CUSTOMER_ID_COL], "left_semi", hot=hot_keys
        )
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            F.min("_row").alias("_first"),
            (F.min(row_struct) != F.max(row_struct)).alias("_conflicts"),
        )
    )

    numeric_cols = (column(slot.feature) for slot in encoder.slots if not slot.is_text)
    has_infinity = array_contains(
        array(lit(False), *map(is_infinite, numeric_cols)), True
    )
    status = (
        when(coalesce(CUSTOMER_ID_COL, lit("")) == "", "missing_id")
        .when(col("_conflicts"), "conflicting_id")
        .when(has_infinity, "infinite_feature")
        .when(col("_row") > col("_first"), "repeat")
        .otherwise(ACCEPTED)
    )
    joined = salted_lookup_join(
        with_row_ids, duplicate_summary, [CUSTOMER_ID_COL], "left", hot=hot_keys
    )
    return joined.withColumn("verdict", status).drop("_row", "_first", "_conflicts")


def find_coverage_issues(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return IDs not in both tables exactly once, as ``unscored``, ``orphan`` or ``repeated``."""
    inputs = customers.select(CUSTOMER_ID_COL, lit(True).alias("is_input"))
    outputs = predictions.select(CUSTOMER_ID_COL, lit(False).alias("is_input"))
    input_rows = col("input_rows")
    score_rows = col("score_rows")
    issue_type = when(score_rows == 0, "unscored").when(input_rows == 0, "orphan")
    return (
        inputs.union(outputs)
        .filter(col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            count_if("is_input").alias("input_rows"),
            count_if(~col("is_input")).alias("score_rows"),
        )
        .filter((input_rows != 1) | (score_rows != 1))
        .withColumn("problem", issue_type.otherwise("repeated"))
    )
