"""Feature and score drift, measured by the population stability index (PSI)."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from nextbuy.columns import SCORED_AT_COL, SCORE_COL
from nextbuy.functions.buckets import bucketize
from nextbuy.functions.fill import fill_missing_numeric, fill_missing_string
from nextbuy.functions.names import column
from nextbuy.functions.reshape import explode_records
from nextbuy.functions.scores import score_bin, psi_term
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.ordering import with_running_totals
from nextbuy.operators.quantiles import exact_quantiles
from nextbuy.operators.runs import RUN_NO, RunCalendar
from nextbuy.sources.small import create_lookup_dataframe


def feature_stability(
    earlier_df: DataFrame, later_df: DataFrame, rules: FeatureRules
) -> DataFrame:
    """Compute each feature's PSI, binning by category or by the deciles of ``earlier_df``."""
    deciles = exact_quantiles(earlier_df, rules.number_features(earlier_df), parts=10)
    categorical_cols = rules.text_features(earlier_df)
    bin_records = [
        {"feature": name, "text": column(name), "decile": 0}
        for name in categorical_cols
    ]
    bin_records += [
        {
            "feature": name,
            "text": "",
            "decile": bucketize(column(name), set(cutoffs.values())),
        }
        for name, cutoffs in deciles.items()
    ]
    filled_cols = {name: fill_missing_string(name) for name in categorical_cols} | {
        n: fill_missing_numeric(n) for n in deciles
    }
    bin_counts_df = (
        earlier_df.select(*filled_cols.values(), lit(True))
        .union(later_df.select(*filled_cols.values(), lit(False)))
        .toDF(*filled_cols, "is_earlier")
        .select(explode_records(bin_records), "is_earlier")
        .groupBy("feature", "text", "decile")
        .agg(*_counts_by_period())
    )
    bin_psi = psi_term(
        try_divide("later", lit(later_df.count())),
        try_divide("earlier", lit(earlier_df.count())),
    )
    return bin_counts_df.groupBy("feature").agg(
        count("*").alias("bins"), F.sum(bin_psi).alias("psi")
    )


def score_stability(scores_df: DataFrame) -> DataFrame:
    """Compute the PSI and exact Kolmogorov-Smirnov distance between consecutive scoring runs."""
    calendar = RunCalendar(scores_df)
    paired_df = calendar.in_both_roles(calendar.numbered(scores_df))
    score_counts_df = paired_df.groupBy(RUN_NO, SCORE_COL).agg(*_counts_by_period())
    cumulative_df = with_running_totals(
        score_counts_df, [RUN_NO], [SCORE_COL], ["earlier", "later"]
    )

    def share(row_count: Column, period: str) -> Column:
        return row_count / col(f"total_{period}")

    cdf_gap = F.abs(
        share(col("running_later"), "later") - share(col("running_earlier"), "earlier")
    )
    bin_psi = psi_term(
        share(F.sum("later"), "later"), share(F.sum("earlier"), "earlier")
    )
    drift_df = (
        cumulative_df.groupBy(
            RUN_NO, "total_earlier", "total_later", score_bin(col(SCORE_COL))
        )
        .agg(bin_psi.alias("term"), F.max(cdf_gap).alias("gap"))
        .groupBy(RUN_NO)
        .agg(F.sum("term").alias("psi"), F.max("gap").alias("ks_distance"))
    )
    run_lookup_df = create_lookup_dataframe(
        scores_df.sparkSession,
        (
            {**run, "previous_scored_at": prev_run[SCORED_AT_COL]}
            for prev_run, run in pairwise(calendar.runs)
        ),
        f"{RUN_NO} int, {SCORED_AT_COL} string, previous_scored_at string",
    )
    return run_lookup_df.join(drift_df, RUN_NO).drop(RUN_NO)


def _counts_by_period() -> list[Column]:
    is_earlier = col("is_earlier")
    return [count_if(is_earlier).alias("earlier"), count_if(~is_earlier).alias("later")]
