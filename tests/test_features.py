"""Test feature cleaning, train/validation splitting and categorical encoding."""

import hashlib
from collections import Counter

import pytest

from nextbuy.functions.names import clean_name
from nextbuy.models.encoder import FeatureEncoder, FeatureSlot
from nextbuy.operators import vocabulary
from nextbuy.operators.features import (
    FeatureRules,
    drop_incomplete_numeric_rows,
    describe_columns,
    filter_labelled,
    prepare_features,
)
from nextbuy.operators.split import assign_fold, assign_split
from nextbuy.operators.vocabulary import encode, fit_encoder
from tests.support import INF, NAN, assert_same_rows

RULES = FeatureRules()
RAW_SCHEMA = """
    `Customer ID` string, `Customer Name` string, `Order Count (365D)` int, `A.B` double,
    `Spend-$` string, credit decimal(5,2), size smallint, `Next 30D Spend` double,
    `Purchased Next 30D` int
"""


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        ("Order Count (365D)", "order_count_365d"),
        ("_A=B;C_", "a_b_c"),
        ("a,\t{b}\n", "a_b"),
        ("Spend-$", "spend-$"),
        ("a__b", "a__b"),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_prepare_features_imputes_by_type_for_raw_and_clean_names(spark):
    rows = [
        (None, "x", None, NAN, None, None, None, 1.0, None),
        ("a", "y", 3, INF, "", None, 2, 2.0, 1),
    ]
    prepared_df = prepare_features(spark.createDataFrame(rows, RAW_SCHEMA), RULES)
    assert prepared_df.dtypes == [
        ("customer_id", "string"),
        ("order_count_365d", "int"),
        ("a.b", "double"),
        ("spend-$", "string"),
        ("credit", "decimal(5,2)"),
        ("size", "smallint"),
        ("purchased_next_30d", "int"),
    ]
    expected = [
        (None, 0, 0.0, "UNKNOWN", None, None, None),
        ("a", 3, INF, "", None, 2, 1),
    ]
    assert_same_rows(prepared_df, expected)
    assert_same_rows(prepare_features(prepared_df, RULES), expected)


def test_rejects_column_names_that_collide_after_cleaning(spark):
    with pytest.raises(ValueError, match="both clean to 'a_b'"):
        prepare_features(spark.createDataFrame([], "`A B` int, a_b int"), RULES)


def test_column_roles_are_reported_for_empty_input(spark):
    report = describe_columns(spark.createDataFrame([], RAW_SCHEMA), RULES).collect()
    assert {row.raw_name: row.role for row in report} == {
        "Customer ID": "key",
        "Customer Name": "dropped",
        "Order Count (365D)": "numeric",
        "A.B": "numeric",
        "Spend-$": "categorical",
        "credit": "ignored",
        "size": "ignored",
        "Next 30D Spend": "dropped",
        "Purchased Next 30D": "target",
    }


def test_drops_only_rows_with_null_or_nan_numeric_features(spark):
    rows = [(None, None, value) for value in (1.0, None, NAN, INF)]
    df = spark.createDataFrame(
        rows, "customer_id string, purchased_next_30d int, x double"
    )
    assert_same_rows(drop_incomplete_numeric_rows(df, RULES), [rows[0], rows[3]])


def test_filter_labelled_keeps_only_binary_labels(spark):
    df = spark.createDataFrame(
        [(v,) for v in (0.0, 1.0, 0.5, 2.0, NAN, None)], "y double"
    )
    assert_same_rows(filter_labelled(df, "y"), [(0.0, 0), (1.0, 1)])


def test_split_and_fold_depend_only_on_customer_id(spark):
    ids = [None, "", " a", "é", *(f"c{n}" for n in range(200))]
    expected = []
    for key in ids:
        bucket = int(hashlib.md5(f"42:{key or ''}".encode()).hexdigest()[:8], 16) % 100
        expected.append((key, "train" if bucket < 80 else "validation", bucket // 20))
    df = spark.createDataFrame(
        [(key,) for key in ids], "customer_id string"
    ).repartition(5)
    assert_same_rows(df.select("customer_id", assign_split(), assign_fold(5)), expected)


@pytest.fixture
def letters(spark):
    return spark.createDataFrame(
        [(text,) for text in [*"bbaazzzc", None]], "`a.b` string"
    )


@pytest.mark.parametrize("max_listed", [1000, 2], ids=["listed", "joined"])
def test_categories_are_indexed_by_frequency_then_value(
    spark, as_if_large, letters, max_listed, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_LISTED_CATEGORIES", max_listed)
    indices = {"z": 0, "a": 1, "b": 2, None: 3, "UNKNOWN": 3, "c": 4, "Z": 5, "": 5}
    df = spark.createDataFrame(
        [(t, t) for t in [*indices] * 6], "text string, `a.b` string"
    )
    indexed_df = encode(df, fit_encoder(letters, RULES), "text")
    assert Counter(map(tuple, indexed_df.collect())) == dict.fromkeys(
        indices.items(), 6
    )


def test_small_vocabulary_is_stored_inline(letters):
    assert fit_encoder(letters, RULES).slots == (
        FeatureSlot("a.b", ("z", "a", "b", "UNKNOWN", "c")),
    )


def test_fit_encoder_without_categorical_features(spark):
    df = spark.createDataFrame([("a", 1)], "customer_id string, age int")
    assert fit_encoder(df, RULES).slots == (FeatureSlot("age"),)


def test_encoder_reports_all_schema_mismatches(spark):
    encoder = FeatureEncoder(
        (FeatureSlot("region", ("a",)), FeatureSlot("age"), FeatureSlot("spend"))
    )
    with pytest.raises(ValueError, match="region is int, not text; age is missing"):
        encoder.check(spark.createDataFrame([], "region int, spend float").schema)
