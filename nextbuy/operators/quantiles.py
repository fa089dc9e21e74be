"""Exact quantiles and bin edges of numeric features after imputation."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, row_number

from nextbuy.functions.fill import fill_missing_numeric
from nextbuy.functions.numeric import integer_divide
from nextbuy.functions.reshape import array_literal, explode_records
from nextbuy.operators.ordering import with_running_totals
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small


def exact_quantiles(
    df: DataFrame, features: Sequence[str], parts: int
) -> dict[str, dict[int, float]]:
    """Return each feature's value at rank ceil(k * n / parts), for k from 1 to parts - 1.

    Ranks are in ascending order. If the input is empty, every feature maps to an empty dict.
    """
    quantiles: dict[str, dict[int, float]] = {feature: {} for feature in features}
    if not features:
        return quantiles
    counts_df = _value_counts(df, features)
    # Each value covers the quantiles in (fraction of rows below it, fraction at or below it], so at
    # most ``parts`` values per feature are collected.
    cumulative_count = col("running_rows")
    total_count = col("total_rows")
    quantile_ranges_df = (
        with_running_totals(counts_df, ["no"], ["value"], ["rows"])
        .select(
            "no",
            "value",
            (
                integer_divide(parts * (cumulative_count - col("rows")), total_count)
                + 1
            ).alias("first"),
            least(
                integer_divide(parts * cumulative_count, total_count), lit(parts - 1)
            ).alias("last"),
        )
        .filter(col("first") <= col("last"))
    )
    for row in collect_small(quantile_ranges_df):
        quantile_indices = range(row["first"], row["last"] + 1)
        quantiles[features[row["no"]]].update(
            dict.fromkeys(quantile_indices, row["value"])
        )
    return quantiles


def bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> list[list[float]]:
    """Return the lower edge of every bin except the first, for each feature.

    If a feature has at most ``bins`` distinct values, each gets its own bin. Otherwise a value
    frequent enough to span several bins gets a dedicated bin, and the rest are binned by frequency.
    This keeps rare values from being merged with a frequent neighbouring value.
    """
    counts_df = materialize(_value_counts(df, features))
    caps = array_literal(_weight_caps(counts_df, len(features), bins), "bigint")
    weighted_df = counts_df.withColumn("weight", least("rows", caps[col("no")]))
    doubled_midpoint = 2 * col("running_weight") - col("weight")
    lower_edges_df = (
        with_running_totals(weighted_df, ["no"], ["value"], ["weight"])
        .groupBy("no", integer_divide(bins * doubled_midpoint, 2 * col("total_weight")))
        .agg(F.min("value").alias("value"))
    )
    edges = [[] for _ in features]
    for row in collect_small(lower_edges_df):
        edges[row["no"]].append(row["value"])
    return [sorted(values)[1:] for values in edges]


def _weight_caps(counts_df: DataFrame, num_features: int, bins: int) -> list[int]:
    """Return each feature's maximum weight for a single value, equal to the weight of two bins."""
    frequency_window = Window.partitionBy("no").orderBy(desc("rows"))
    ranked_df = counts_df.withColumn("place", row_number().over(frequency_window))
    totals_df = counts_df.groupBy("no").agg(F.sum("rows").alias("total"))
    top_counts = defaultdict(list)
    for row in collect_small(
        ranked_df.filter(col("place") <= bins + 1).join(totals_df, "no")
    ):
        top_counts[row["no"], row["total"]].append(row["rows"])

    caps = [1] * num_features
    for (feature_index, remaining_rows), counts in top_counts.items():
        if len(counts) > bins:
            remaining_bins = bins
            for count in sorted(counts, reverse=True):
                if count * remaining_bins > 2 * remaining_rows:
                    remaining_rows = remaining_rows - count
                    remaining_bins = remaining_bins - 2
            caps[feature_index] = -(-2 * remaining_rows // remaining_bins)
    return caps


def _value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_values = explode_records(
        {"no": i, "value": fill_missing_numeric(f)} for i, f in enumerate(features)
    )
    return (
        df.select(feature_values).groupBy("no", "value").agg(F.count("*").alias("rows"))
    )
