"""Campaign audience selection and uplift measurement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from nextbuy.columns import CUSTOMER_ID_COL, SCORE_COL
from nextbuy.functions.buckets import hash_bucket
from nextbuy.functions.scores import predicts_purchase
from nextbuy.functions.time import days, timestamp_ntz_literal, scoring_run_timestamp
from nextbuy.operators.outcomes import PURCHASED_AT, bought_within_horizon
from nextbuy.operators.ranking import DECILES, best_scores, with_tiles
from nextbuy.operators.skew import salted_lookup_join
from nextbuy.sources.scratch import materialize

CAMPAIGN = "campaign"


def audience_decisions(
    scores_df: DataFrame,
    customers_df: DataFrame,
    contacts_df: DataFrame,
    campaign: str,
    cooldown_days: int,
    control_percent: int,
) -> DataFrame:
    """Assign each predicted buyer in a scoring run the first ``decision`` that applies.

    - ``not_a_customer``: the ID is not in the customer table.
    - ``no_consent``: at least one of the customer's rows is not opted in.
    - ``resting``: the customer may have been contacted in the ``cooldown_days`` before the run.
    - ``control``: a hash of the campaign name and ID assigns the customer to the control group.
    - ``contact``: none of the above.
    """
    run_at = timestamp_ntz_literal(
        scores_df.agg(F.min(scoring_run_timestamp())).first()[0]
    )
    contacted_at = col("contacted_at")
    is_recent = (run_at - days(cooldown_days) <= contacted_at) & (contacted_at < run_at)
    recent_contacts_df = contacts_df.filter(
        is_recent & ~col("is_control").eqNullSafe(True)
    )
    cooldown_df = recent_contacts_df.select(
        CUSTOMER_ID_COL, lit(True).alias("rests")
    ).distinct()
    has_consent = bool_and(col("email_opt_in").eqNullSafe(True)).alias("consents")
    decision = (
        when(col("consents").isNull(), "not_a_customer")
        .when(~col("consents"), "no_consent")
        .when(col("rests"), "resting")
        .when(hash_bucket(col(CUSTOMER_ID_COL), campaign) < control_percent, "control")
        .otherwise("contact")
    )
    return (
        best_scores(scores_df.filter(predicts_purchase(col(SCORE_COL))))
        .join(
            customers_df.groupBy(CUSTOMER_ID_COL).agg(has_consent),
            CUSTOMER_ID_COL,
            "left",
        )
        .join(cooldown_df, CUSTOMER_ID_COL, "left")
        .select(CUSTOMER_ID_COL, SCORE_COL, decision.alias("decision"))
    )


def uplift_by_decile(
    contacts_df: DataFrame, scores_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Return the conversion rate uplift of treatment over control, per campaign and decile.

    Deciles use each member's latest score as of campaign entry; unscored members get decile 0.
    """
    members_df = materialize(_campaign_members(contacts_df))
    join_keys = [CAMPAIGN, CUSTOMER_ID_COL]
    start = col("start")
    run_scores_df = best_scores(
        scores_df.withColumn("run_at", scoring_run_timestamp()), ["run_at"]
    )
    entry_scores_df = (
        salted_lookup_join(
            members_df,
            run_scores_df,
            [CUSTOMER_ID_COL],
            condition=col("run_at") <= start,
        )
        .groupBy(join_keys)
        .agg(max_by(SCORE_COL, "run_at").alias(SCORE_COL))
    )
    deciles_df = with_tiles(entry_scores_df, [CAMPAIGN], decile=DECILES).select(
        *join_keys, "decile"
    )
    purchase_times_df = purchases_df.select(CUSTOMER_ID_COL, PURCHASED_AT)
    buyers_df = salted_lookup_join(
        purchase_times_df,
        members_df,
        [CUSTOMER_ID_COL],
        condition=bought_within_horizon(start),
    )
    buyers_df = buyers_df.select(*join_keys, lit(True).alias("bought")).distinct()

    is_control = col("is_control")
    counts_df = (
        members_df.join(deciles_df, join_keys, "left")
        .join(buyers_df, join_keys, "left")
        .groupBy(CAMPAIGN, coalesce("decile", lit(0)).alias("decile"))
        .agg(
            count_if(~is_control).alias("contacted"),
            count_if(is_control).alias("controls"),
            count_if(~is_control & col("bought")).alias("contacted_buyers"),
            count_if(is_control & col("bought")).alias("control_buyers"),
        )
    )
    treatment_rate, treatment_variance = _conversion_rate_and_variance(
        "contacted_buyers", "contacted"
    )
    control_rate, control_variance = _conversion_rate_and_variance(
        "control_buyers", "controls"
    )
    return counts_df.withColumns(
        {
            "uplift": treatment_rate - control_rate,
            "std_error": sqrt(treatment_variance + control_variance),
        }
    )


def _campaign_members(contacts_df: DataFrame) -> DataFrame:
    """Return ``start`` and ``is_control`` of the first valid contact per campaign and customer."""
    contact = struct(col("contacted_at").alias("start"), "contact_id", "is_control")
    return (
        contacts_df.dropna(subset=[CAMPAIGN, CUSTOMER_ID_COL, "is_control"])
        .groupBy(CAMPAIGN, CUSTOMER_ID_COL)
        .agg(F.min(contact).alias("first"))
        .select(CAMPAIGN, CUSTOMER_ID_COL, "first.start", "first.is_control")
    )


def _conversion_rate_and_variance(
    buyers_col: str, group_size_col: str
) -> tuple[Column, Column]:
    rate = try_divide(buyers_col, group_size_col)
    return rate, try_divide(rate * (1 - rate), group_size_col)
