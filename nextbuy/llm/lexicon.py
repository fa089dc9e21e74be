"""Match lexicons of words and stems against text, and learn them from labelled documents.

Entries are matched against text normalised by ``plain``. Every entry starts with a space, and whole
words also end with one: ``" fool "`` matches the exact word and ``" fool"`` matches it as a prefix.
"""

import string
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    desc,
    explode,
    left,
    lit,
    size,
    when,
)

from nextbuy.llm.batches import map_batches
from nextbuy.llm.near_dedup import mark_near_duplicates
from nextbuy.sources.scratch import materialize, scratch_scope

# Maximum stems collected to the driver per pass. Later passes re-rank the rest.
CANDIDATES_PER_PASS = 5_000
STEM_LETTERS = range(3, 11)
# The highest log-likelihood ratio expected by chance among a few hundred thousand stems.
_MIN_LOG_LIKELIHOOD_RATIO = 12.0
_MIN_DOCUMENTS = 2
# Factor applied to a document's weight for each of its words matched by a selected entry.
_EXPLAINED_WEIGHT = 0.4
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def plain(text: bytes) -> str:
    """Lowercase text, replace ASCII punctuation and whitespace with spaces, and pad both ends."""
    return f" {text.translate(_TO_SPACES).decode(errors='replace').lower()} "


class Lexicon:
    """Aho-Corasick matcher that finds all entries in a single pass over a text."""

    def __init__(self, entries: Iterable[str]):
        self.entries = tuple(dict.fromkeys(entries))
        self._automaton = ahocorasick.Automaton()
        for entry_id, entry in enumerate(self.entries):
            self._automaton.add_word(entry, entry_id)
        self._automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.entries,)

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the word offset and entry index of each match in normalised text."""
        matches = self._automaton.iter(text) if self.entries else ()
        return [
            (end - len(self.entries[entry_id]) + 2, entry_id)
            for end, entry_id in matches
        ]


def word_at(text: str, offset: int) -> str:
    """Return the word starting at ``offset`` in normalised text."""
    return text[offset : text.index(" ", offset)]


def learn_lexicon_entries(sample: DataFrame, known: Iterable[str] = ()) -> list[str]:
    """Learn words and stems that predict label 1 in a sample, beyond the ``known`` entries.

    Entries are selected greedily, down-weighting documents that earlier entries match. Spark ranks
    all stems and re-ranks them whenever the top candidates run out, until none scores high enough.
    Duplicate texts count once, to avoid selecting neutral words from a heavily duplicated document.
    """
    known, learned = list(dict.fromkeys(known)), []
    with scratch_scope():
        texts = materialize(_merge_duplicates(sample))
        while True:
            selected = [*known, *learned]
            candidates, next_best_score = _find_candidate_stems(texts, selected)
            lexicon = Lexicon([*selected, *candidates])
            # The tolerance stops rounding errors from rejecting a candidate tied at the cutoff.
            min_score = max(
                _MIN_LOG_LIKELIHOOD_RATIO, (next_best_score or 0) * (1 - 1e-6)
            )
            new_entries = _select_entries(
                _collect_matches(texts, lexicon),
                lexicon.entries,
                len(selected),
                min_score,
            )
            learned += new_entries
            if not new_entries or next_best_score is None:
                return learned


def _distinct_words(text: str) -> list[str]:
    """Return distinct words of normalised text, splitting only on spaces, where entries start."""
    return list(set(text.split(" ")) - {""})


def _match_entries(lexicon: Lexicon, text: str) -> list[int]:
    """Return each entry's index once per distinct word it matches in normalised text."""
    matches = {
        (entry_id, word_at(text, offset)) for offset, entry_id in lexicon.find(text)
    }
    return sorted(entry_id for entry_id, _ in matches)


def _merge_duplicates(sample: DataFrame) -> DataFrame:
    """Merge exact and near duplicates with the same label into one text of their distinct words."""
    marked = mark_near_duplicates(sample)
    duplicate_groups = marked.filter(~col("kept")).select("component_id").distinct()
    duplicates = marked.join(duplicate_groups, "component_id").select(
        "doc_id", "component_id"
    )
    words = map_batches(
        lambda texts: [_distinct_words(plain(text)) for text in texts.to_pylist()],
        "array<string>",
        col("text"),
    )
    merged = (
        sample.join(duplicates, "doc_id")
        .select(col("component_id").alias("doc_id"), "label", words.alias("words"))
        .select("doc_id", "label", explode("words").alias("word"))
        .distinct()
        .groupBy("doc_id", "label")
        .agg(array_join(collect_list("word"), " ").alias("text"))
    )
    return sample.join(duplicates, "doc_id", "left_anti").unionByName(merged)


def _find_candidate_stems(
    sample: DataFrame, selected: Sequence[str]
) -> tuple[list[str], float | None]:
    """Return the top-scoring new stems given ``selected``, and the next best score, if any."""
    lexicon = Lexicon(selected)
    prefixes = {entry[:end] for entry in selected for end in range(len(entry))}

    def extract_features(texts: pa.Array) -> list[tuple]:
        return [
            (
                _distinct_words(text),
                _EXPLAINED_WEIGHT ** len(_match_entries(lexicon, text)),
            )
            for text in map(plain, texts.to_pylist())
        ]

    def score_stems(entries: pa.Array, ones: pa.Array, zeros: pa.Array) -> pa.Array:
        stems = map(bytes.decode, entries.to_pylist())
        overlaps = np.array(
            [stem in prefixes or stem.startswith(lexicon.entries) for stem in stems]
        )
        return pa.array(
            _log_likelihood_ratio(ones.to_numpy(), zeros.to_numpy(), *word_totals),
            mask=overlaps,
        )

    features = map_batches(
        extract_features, "struct<words: array<string>, weight: double>", col("text")
    )
    label, num_words = col("label"), size("words")
    with scratch_scope():
        texts = sample.select("doc_id", "label", features.alias("read"))
        texts = materialize(texts.select("doc_id", "label", "read.*"))
        sums = texts.agg(
            F.sum(label * col("weight") * num_words), F.sum((1 - label) * num_words)
        ).first()
        word_totals = [total or 0 for total in sums]
        score = map_batches(
            score_stems, "double", *map(col, ("entry", "unexplained", "zeros"))
        )
        top_stems = (
            _count_stems(texts)
            .select("entry", score.alias("evidence"))
            .filter(col("evidence").isNotNull())
            .orderBy(desc("evidence"), desc("entry"))
            .take(CANDIDATES_PER_PASS + 1)
        )
    next_best_score = (
        top_stems.pop().evidence if len(top_stems) > CANDIDATES_PER_PASS else None
    )
    return [row.entry for row in top_stems], next_best_score


def _count_stems(texts: DataFrame) -> DataFrame:
    """Count stems, keeping those that occur mostly with label 1 and in multiple such documents."""
    entry = concat(lit(" "), "word", lit(" "))
    stems = array(entry, *(left(entry, lit(length + 1)) for length in STEM_LETTERS))
    label, ones = col("label"), col("ones")
    positive_doc_id = when(label == 1, col("doc_id"))
    counts = {"ones": label, "zeros": 1 - label, "unexplained": label * col("weight")}
    aggregations = [F.sum(name).alias(name) for name in counts]
    aggregations += [F.min("first").alias("first"), F.max("last").alias("last")]
    return (
        texts.withColumns(counts | {"first": positive_doc_id, "last": positive_doc_id})
        .withColumn("word", explode("words"))
        .groupBy("word")
        .agg(*aggregations)
        .withColumn("entry", explode(array_distinct(stems)))
        .groupBy("entry")
        .agg(*aggregations)
        .filter(
            (ones > _MIN_DOCUMENTS)
            & (ones > col("zeros"))
            & (col("first") < col("last"))
        )
    )


def _collect_matches(sample: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each text's label, distinct word count and matched entries to the driver."""

    def match_batch(texts: pa.Array) -> list[tuple]:
        return [
            (len(_distinct_words(text)), _match_entries(lexicon, text))
            for text in map(plain, texts.to_pylist())
        ]

    matches = map_batches(
        match_batch, "struct<words: long, entries: array<int>>", col("text")
    )
    rows = sample.select("doc_id", "label", matches.alias("hits")).toArrow()
    return rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).flatten()


def _select_entries(
    rows: pa.Table, entries: Sequence[str], num_known: int, min_score: float
) -> list[str]:
    """Greedily select entries to add to the first ``num_known``. None is a prefix of another."""
    is_positive = rows["label"].to_numpy() == 1
    word_counts = rows["hits.words"].to_numpy()
    matches = rows["hits.entries"].combine_chunks()
    num_entries = len(entries)
    entry_ids, row_ids = (
        matches.flatten().to_numpy(),
        matches.value_parent_indices().to_numpy(),
    )
    negative_counts = np.bincount(
        entry_ids[~is_positive[row_ids]], minlength=num_entries
    )
    entry_ids, row_ids = entry_ids[is_positive[row_ids]], row_ids[is_positive[row_ids]]
    doc_counts = np.bincount(
        np.unique(row_ids * num_entries + entry_ids) % max(1, num_entries),
        minlength=num_entries,
    )
    is_eligible = doc_counts >= _MIN_DOCUMENTS
    weights = is_positive.astype(float)

    def select_entry(entry_id: int) -> str:
        entry = entries[entry_id]
        is_eligible[
            [other.startswith(entry) or entry.startswith(other) for other in entries]
        ] = False
        np.multiply.at(weights, row_ids[entry_ids == entry_id], _EXPLAINED_WEIGHT)
        return entry

    selected = [select_entry(entry_id) for entry_id in range(num_known)]
    while is_eligible.any():
        positive_counts = np.bincount(entry_ids, weights[row_ids], num_entries)
        scores = is_eligible * _log_likelihood_ratio(
            positive_counts,
            negative_counts,
            weights @ word_counts,
            word_counts[~is_positive].sum(),
        )
        if scores.max() < min_score:
            break
        selected.append(select_entry(scores.argmax()))
    return selected[num_known:]


def _log_likelihood_ratio(
    ones: np.ndarray, zeros: np.ndarray, total_ones: float, total_zeros: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each entry's label-1 rate, or 0 if below the base rate."""
    base_rate = (total_ones + 1) / (total_ones + total_zeros + 2)
    rate = np.clip(ones / np.maximum(ones + zeros, 1e-9), base_rate, 1 - 1e-12)
    return ones * np.log(rate / base_rate) + zeros * np.log(
        (1 - rate) / (1 - base_rate)
    )
