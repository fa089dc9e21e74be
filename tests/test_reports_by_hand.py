"""Test reports on small inputs, with expected values calculated by hand rather than in SQL."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

from nextbuy.columns import LABEL_COL
from nextbuy.operators.campaigns import audience_decisions, uplift_by_decile
from nextbuy.operators.drift import feature_stability, score_stability
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.lift import gains_curve
from nextbuy.operators.outcomes import lift_by_run, monthly_spend_by_score, run_outcomes
from nextbuy.operators.runs import decile_transitions
from nextbuy.operators.snapshots import purchase_features
from nextbuy.operators.validation import find_coverage_issues
from tests.support import assert_same_rows

MARCH = "2025-03-01T00:00:00+00:00"
APRIL = "2025-04-01T00:00:00+00:00"


def scores(spark, **scores_by_run):
    run_timestamps = {"march": MARCH, "april": APRIL}
    rows = [
        (run_timestamps[run], 1, *pair)
        for run, pairs in scores_by_run.items()
        for pair in pairs.items()
    ]
    schema = "scored_at string, model_version bigint, customer_id string, propensity_score double"
    return spark.createDataFrame(rows, schema)


def create_purchases_df(spark, *entries):
    """Build purchases from (customer_id, purchased_at, amount[, received_at]) tuples.

    Pass received_at for late-arriving purchases. The first row is duplicated.
    """
    rows = [
        (
            purchase_id,
            customer_id,
            *map(
                datetime.fromisoformat, (purchased_at, *received_at, purchased_at)[:2]
            ),
            Decimal(amount),
        )
        for purchase_id, (customer_id, purchased_at, amount, *received_at) in enumerate(
            entries
        )
    ]
    schema = """
        purchase_id bigint, customer_id string, purchased_at timestamp_ntz,
        received_at timestamp_ntz, amount decimal(12,2)
    """
    return spark.createDataFrame(rows + rows[:1], schema)


def create_contacts_df(spark, *entries):
    rows = [
        (
            contact_id,
            customer_id,
            "spring",
            datetime.fromisoformat(contacted_at),
            is_control,
        )
        for contact_id, (customer_id, contacted_at, is_control) in enumerate(entries)
    ]
    schema = """
        contact_id bigint, customer_id string, campaign string, contacted_at timestamp_ntz,
        is_control boolean
    """
    return spark.createDataFrame(rows, schema)


def test_snapshot_includes_lapsed_customers_and_lifetime_spend(spark):
    purchases_df = create_purchases_df(
        spark,
        ("lapsed", "2023-07-01", 30),
        ("regular", "2023-01-01", 100),
        ("regular", "2025-02-01", 10),
        ("regular", "2025-06-21", 40),
        ("regular", "2025-06-30", 999, "2025-07-02"),
        ("regular", "2025-07-30", 5, "2025-09-01"),
        ("new", "2025-07-01", 7),
    )
    assert_same_rows(
        purchase_features(purchases_df, date(2025, 7, 1), "bought").drop("as_of_date"),
        [
            ("lapsed", 731, 0, 30.0, 30.0, None, 0),
            ("regular", 10, 2, 150.0, 50.0, 4.0, 1),
        ],
    )


def test_feature_drift(spark):
    schema = "tier string, age int"
    baseline_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("b", 2)], schema
    )
    current_df = spark.createDataFrame([("a", 0), ("a", 1), ("a", 2), ("b", 2)], schema)
    expected_psi = 0.25 * log(0.75 / 0.5) - 0.25 * log(0.25 / 0.5)
    drift_df = feature_stability(baseline_df, current_df, FeatureRules())
    assert_same_rows(drift_df, [("tier", 2, expected_psi), ("age", 2, 0.0)])


def test_score_drift(spark):
    march = [0.11, 0.12, 0.91, 0.92]
    april = [0.13, 0.95, 0.96, 0.97]
    scores_df = scores(
        spark, march=dict(zip("abcd", march)), april=dict(zip("abcd", april))
    )
    assert_same_rows(score_stability(scores_df), [(APRIL, MARCH, 0.25 * log(3), 0.75)])


def test_decile_migration(spark):
    scores_df = scores(
        spark,
        march={"a": 0.9, "b": 0.5, "c": 0.1},
        april={"b": 0.8, "a": 0.7, "d": 0.2},
    )
    transitions = [(1, 2), (2, 1), (3, 0), (0, 3)]
    assert_same_rows(
        decile_transitions(scores_df),
        [(APRIL, *transition, 1) for transition in transitions],
    )


def test_cumulative_gains(spark):
    rows = [
        ("a", 1, 30.0),
        ("b", 0, None),
        ("c", 1, 10.0),
        ("d", 0, 0.0),
        ("unscored", 1, 99.0),
    ]
    customers_df = spark.createDataFrame(
        rows, ["customer_id", LABEL_COL, "next_30d_spend"]
    )
    gains_df = gains_curve(
        customers_df, scores(spark, march=dict(zip("abcd", [0.9, 0.7, 0.5, 0.3])))
    )
    assert_same_rows(
        gains_df.select("percentile", "buyer_share", "spend_share", "cumulative_lift"),
        [
            (1, 0.5, 0.75, 2.0),
            (2, 0.5, 0.75, 1.0),
            (3, 1.0, 1.0, 4 / 3),
            (4, 1.0, 1.0, 1.0),
        ],
    )


def test_outcomes_lift_and_spend_for_historical_runs(spark):
    scores_df = scores(spark, march={"a": 0.25, "b": 0.95}, april={"a": 0.75})
    purchases_df = create_purchases_df(
        spark,
        ("a", "2025-03-01", 1),
        ("a", "2025-02-28", 2),
        ("a", "2025-04-01", 4),
        ("b", "2025-03-31", 8),
        ("b", "2025-04-02", 16),
    )
    assert_same_rows(
        run_outcomes(scores_df, purchases_df).select(
            "scored_at", "customer_id", "purchase_count", "spend"
        ),
        [
            (MARCH, "a", 1, Decimal(1)),
            (MARCH, "b", 0, Decimal(0)),
            (APRIL, "a", 1, Decimal(4)),
        ],
    )
    assert_same_rows(
        lift_by_run(scores_df, purchases_df).select("scored_at", "bucket", "lift"),
        [(MARCH, 1, 0.0), (MARCH, 2, 2.0), (APRIL, 1, 1.0)],
    )
    spend_by_band = [(2, -1, 2), (3, 2, 1), (3, 9, 8), (4, 7, 4), (4, 9, 16)]
    assert_same_rows(
        monthly_spend_by_score(scores_df, purchases_df),
        [
            (date(2025, month, 1), band, 1, 1, Decimal(spend))
            for month, band, spend in spend_by_band
        ],
    )


def test_prediction_coverage(spark):
    customers_df = spark.createDataFrame(
        [(key,) for key in [*"abbc", None]], "customer_id string"
    )
    issues_df = find_coverage_issues(
        customers_df, scores(spark, march=dict.fromkeys("abd", 0.5))
    )
    expected = [("b", "repeated"), ("c", "unscored"), ("d", "orphan")]
    assert_same_rows(issues_df.select("customer_id", "problem"), expected)


def test_audience_decisions(spark):
    rows = [("b", True), ("b", None), *((key, True) for key in "cdef")]
    customers_df = spark.createDataFrame(
        rows, "customer_id string, email_opt_in boolean"
    )
    contacts_df = create_contacts_df(
        spark,
        ("c", "2025-03-02", None),
        ("d", "2025-03-20", True),
        ("e", "2025-04-01", False),
    )
    scores_df = scores(spark, april=dict.fromkeys("abcde", 0.6) | {"f": 0.5})
    decisions_df = audience_decisions(
        scores_df, customers_df, contacts_df, "summer", 30, control_percent=0
    )
    expected = ["not_a_customer", "no_consent", "resting", "contact", "contact"]
    assert_same_rows(decisions_df.drop("propensity_score"), zip("abcde", expected))


def test_campaign_uplift(spark):
    contacts_df = create_contacts_df(
        spark,
        *((key, "2025-03-10", key in "cd") for key in "abcde"),
        ("c", "2025-03-11", False),
        ("f", "2025-03-10", None),
    )
    scores_df = scores(spark, march={"e": 0.4}, april={"a": 0.9})
    purchases_df = create_purchases_df(
        spark, ("a", "2025-03-10", 1), ("c", "2025-04-09", 1)
    )
    assert_same_rows(
        uplift_by_decile(contacts_df, scores_df, purchases_df),
        [
            ("spring", 0, 2, 2, 1, 0, 0.5, sqrt(0.125)),
            ("spring", 1, 1, 0, 0, 0, None, None),
        ],
    )
