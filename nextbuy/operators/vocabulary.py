"""Category indexing: the most frequent category gets index 0, with ties broken by code point.

Every category is indexed, however rare. Free-form text makes a vocabulary grow with the data, so
large vocabularies are kept as tables and joined. Only small ones are inlined in the query plan.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc, when, xxhash64

from nextbuy.functions.fill import fill_missing_string
from nextbuy.functions.reshape import explode_records
from nextbuy.models.encoder import CategoryTable, FeatureEncoder, FeatureSlot
from nextbuy.operators.features import FeatureRules
from nextbuy.operators.ordering import RANK, with_rank
from nextbuy.operators.skew import HotKeys, detect_hot_keys, salted_lookup_join
from nextbuy.session import task_count
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small, small_frame

# Features above this cardinality are encoded with a join. The indices are the same either way.
MAX_LISTED_CATEGORIES = 1_000
# A stream cannot be sampled for hot keys, so this many of the most frequent categories are salted.
_STREAM_HOT_CATEGORIES = 100


def category_counts(rows: DataFrame, features: Sequence[str], name: str) -> DataFrame:
    """Count rows per ``feature`` and ``category`` as ``name``, after filling missing values."""
    if not features:
        return small_frame(
            rows.sparkSession, [], f"feature string, category string, {name} bigint"
        )
    unpivoted = rows.select(
        explode_records(
            {"feature": f, "category": fill_missing_string(f)} for f in features
        )
    )
    return unpivoted.groupBy("feature", "category").agg(count("*").alias(name))


def fit_vocabulary(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign a ``category_index`` to every category of the features, with no cardinality limit."""
    by_frequency = [desc("train_rows"), asc("category")]
    ranked = with_rank(
        category_counts(rows, features, "train_rows"), ["feature"], by_frequency
    )
    index = (col(RANK) - 1).cast("int").alias("category_index")
    return ranked.select("feature", "category", index, "train_rows")


def text_slots(
    vocabulary: DataFrame, features: Sequence[str]
) -> tuple[FeatureSlot, ...]:
    """Build a slot for each feature with all of its categories from a stored vocabulary."""
    counts = collect_small(vocabulary.groupBy("feature").count())
    cardinalities = {row["feature"]: row["count"] for row in counts}
    inline_features = [
        feature
        for feature in features
        if cardinalities.get(feature, 0) <= MAX_LISTED_CATEGORIES
    ]
    entries = collect_small(vocabulary.filter(col("feature").isin(inline_features)))
    categories = defaultdict(list)
    for entry in sorted(entries, key=lambda entry: entry["category_index"]):
        categories[entry["feature"]].append(entry["category"])
    return tuple(
        FeatureSlot(
            f,
            (
                tuple(categories[f])
                if f in inline_features
                else CategoryTable(vocabulary, f, cardinalities[f])
            ),
        )
        for f in features
    )


def fit_encoder(rows: DataFrame, rules: FeatureRules) -> FeatureEncoder:
    """Fit the encoder for a tree model, with categorical features before numeric features."""
    categorical_cols = rules.text_features(rows)
    numeric_cols = rules.number_features(rows)
    if not categorical_cols and not numeric_cols:
        raise ValueError("the table has no text or number feature")
    slots = (
        text_slots(
            materialize(fit_vocabulary(rows, categorical_cols)), categorical_cols
        )
        if categorical_cols
        else ()
    )
    return FeatureEncoder((*slots, *map(FeatureSlot, numeric_cols)))


def with_category_indices(rows: DataFrame, *encoders: FeatureEncoder) -> DataFrame:
    """Join in the ``index_columns`` required by the encoders. Inlined categories need no join."""
    for encoder in encoders:
        encoder.check(rows.schema)
    indexed = rows
    for table in dict.fromkeys(
        table for encoder in encoders for table in encoder.tables
    ):
        if table.index_column not in rows.columns:
            category = fill_missing_string(table.feature).alias("_category")
            lookup = table.entries.drop("feature").toDF("_category", table.index_column)
            hot_keys = _hot_categories(rows.select(category), table)
            joined = salted_lookup_join(
                indexed.select("*", category),
                lookup,
                ["_category"],
                "left",
                hot=hot_keys,
            )
            indexed = joined.drop("_category")
    return indexed


def encode(rows: DataFrame, encoder: FeatureEncoder, *keep: str) -> DataFrame:
    """Encode raw or prepared rows, returning the ``keep`` columns and then one column per slot."""
    return with_category_indices(rows, encoder).select(*keep, *encoder.columns())


def get_vocabulary(spark: SparkSession, encoder: FeatureEncoder) -> DataFrame:
    """Return an encoder's full vocabulary as ``feature``, ``category`` and ``category_index``."""
    inline_entries = (
        {"feature": slot.feature, "category": category, "category_index": index}
        for slot in encoder.text_slots
        for index, category in enumerate(slot.listed)
    )
    vocabulary = small_frame(
        spark, inline_entries, "feature string, category string, category_index int"
    )
    for table in encoder.tables:
        vocabulary = vocabulary.union(table.entries)
    return vocabulary


def vocabulary_changes(
    spark: SparkSession, new: FeatureEncoder, pinned: FeatureEncoder
) -> DataFrame:
    """Diff two encoders' vocabularies, giving each category's index in both and its ``change``."""
    new_vocab = get_vocabulary(spark, new).withColumnRenamed(
        "category_index", "new_index"
    )
    pinned_vocab = get_vocabulary(spark, pinned).withColumnRenamed(
        "category_index", "pinned_index"
    )
    change = (
        when(col("pinned_index").isNull(), "added")
        .when(col("new_index").isNull(), "dropped")
        .when(col("new_index") != col("pinned_index"), "moved")
        .otherwise("same")
    )
    return new_vocab.join(pinned_vocab, ["feature", "category"], "full").withColumn(
        "change", change
    )


def _hot_categories(texts: DataFrame, table: CategoryTable) -> HotKeys:
    if not texts.isStreaming:
        return detect_hot_keys(texts, texts.columns)
    top_categories = table.entries.filter(
        col("category_index") < _STREAM_HOT_CATEGORIES
    )
    hashes = top_categories.select(xxhash64("category")).collect()
    return {key_hash: task_count(texts.sparkSession) for [key_hash] in hashes}
