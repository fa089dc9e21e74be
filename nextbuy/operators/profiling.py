"""Profile raw customer tables to detect data quality issues and target leakage."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    when,
)

from nextbuy.columns import CUSTOMER_ID_COL, LABEL_COL, SCORE_COL
from nextbuy.functions.fill import fill_missing_numeric, fill_missing_string, is_number
from nextbuy.functions.names import column
from nextbuy.functions.numeric import correlation, finite_or_null, is_infinite
from nextbuy.functions.reshape import explode_records
from nextbuy.models.encoder import FeatureEncoder
from nextbuy.operators.features import FeatureRules, filter_labelled
from nextbuy.operators.metrics import classification_metrics
from nextbuy.operators.vocabulary import with_category_indices
from nextbuy.sources.small import collect_small, small_frame

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def number_profile(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute special-value counts, finite-value statistics and the imputed mean per feature."""

    def profile_feature(feature: str) -> dict[str, object]:
        value = column(feature).cast("double")
        finite_value = finite_or_null(value)
        return {
            "feature": feature,
            "row_count": count("*"),
            "null_rows": count_if(value.isNull()),
            "nan_rows": count_if(isnan(value)),
            "infinite_rows": count_if(is_infinite(value)),
            "zero_rows": count_if(value == 0),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
            "mean_value": avg(finite_value),
            "stddev_value": stddev_samp(finite_value),
            "filled_mean": avg(finite_or_null(fill_missing_numeric(feature))),
        }

    return rows.agg(explode_records(map(profile_feature, features)))


def approximate_quantiles(
    rows: DataFrame,
    features: Sequence[str],
    percents: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of each feature's finite values in one pass, using mergeable sketches."""
    probabilities = lit([percent / 100 for percent in percents])
    finite_cols = {feature: finite_or_null(column(feature)) for feature in features}
    sketches_df = rows.agg(
        explode_records(
            {
                "feature": feature,
                "value_count": count(value),
                "quantiles": percentile_approx(
                    value, probabilities, int(1 / rank_error)
                ),
            }
            for feature, value in finite_cols.items()
        )
    )
    exploded_df = sketches_df.select(
        "*", posexplode(lit(list(percents))).alias("point", "percent")
    )
    quantile = get("quantiles", "point").alias("quantile_value")
    return exploded_df.select("feature", "percent", "value_count", quantile)


def pairwise_correlations(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both values are finite."""
    finite_df = rows.select(
        *(finite_or_null(value).alias(name) for name, value in columns.items())
    )
    pairs = list(combinations(sorted(columns), 2))
    pair_records = (
        {"pair": i, "a": column(a), "b": column(b)} for i, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        finite_df.select(explode_records(pair_records))
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_rows"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
    )
    report = [{"column_a": a, "column_b": b, "pair_rows": 0} for a, b in pairs]
    for result in collect_small(correlations_df):
        report[result["pair"]].update(result)
    schema = "column_a string, column_b string, pair_rows bigint, correlation double"
    return small_frame(rows.sparkSession, report, schema)


def single_column_separation(rows: DataFrame, rules: FeatureRules) -> DataFrame:
    """Compute univariate ROC-AUC per numeric column. Separation near 1 indicates target leakage."""
    numeric_cols = [
        field.name
        for field in rows.schema
        if is_number(field) and field.name != rules.target
    ]
    unpivoted_df = filter_labelled(rows, rules.target).select(
        LABEL_COL,
        explode_records(
            {"column_no": i, SCORE_COL: fill_missing_numeric(name)}
            for i, name in enumerate(numeric_cols)
        ),
    )
    report = [
        {"column_name": name, "is_dropped": name in rules.dropped}
        for name in numeric_cols
    ]
    auc_df = classification_metrics(unpivoted_df, ["column_no"]).select(
        "column_no",
        "roc_auc",
        greatest("roc_auc", 1 - col("roc_auc")).alias("separation"),
    )
    for result in collect_small(auc_df):
        report[result["column_no"]].update(result)
    schema = "column_name string, roc_auc double, separation double, is_dropped boolean"
    return small_frame(rows.sparkSession, report, schema)


def find_unseen_categories(rows: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return categories missing from the encoder's vocabulary, with row and customer counts."""
    null_string = lit(None).cast("string")
    records = [
        {
            "feature": slot.feature,
            "category": when(slot.is_unseen(), fill_missing_string(slot.feature)),
        }
        for slot in encoder.text_slots
    ]
    return (
        with_category_indices(rows, encoder)
        .select(
            CUSTOMER_ID_COL,
            explode_records(
                records or [{"feature": null_string, "category": null_string}]
            ),
        )
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            count("*").alias("row_count"),
            count_distinct(CUSTOMER_ID_COL).alias("customers"),
        )
        .withColumn("row_share", col("row_count") / rows.count())
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, plus row and distinct customer counts."""
    return rows.agg(
        explode_records(
            {
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
                "row_count": count("*"),
                "null_rows": count_if(column(name).isNull()),
                "customers": count_distinct(CUSTOMER_ID_COL),
            }
            for position, (name, data_type) in enumerate(rows.dtypes, start=1)
        )
    )
