"""Toxicity classifier using calibrated gradient-boosted trees over dense text features.

Features include lexicon match densities, the number of matches near a second-person pronoun, and
the rates of uppercase letters, punctuation and obfuscated spellings. One lexicon is learned from
the labels to cover languages and slang missing from the built-in English lexicons.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nextbuy.llm.boosted_trees import CalibratedTrees, TreeParams, fit_calibrated_trees
from nextbuy.llm.lexicon import Lexicon, learn_lexicon_entries, plain, word_at
from nextbuy.llm.text_stats import TextStats
from nextbuy.llm.training import (
    MAX_TRAINING_ROWS,
    collect_feature_matrix,
    sample_labelled_documents,
    with_scores,
)
from nextbuy.sources.scratch import scratch_scope

THRESHOLD = 0.7

# Common abusive English terms, by category.
ABUSE_TERMS = {
    "insult": "disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic "
    "scum stupid ugly worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "die hate kill murder punch strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself du dich dir dein toi tu vous usted ustedes"
)
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_PATTERN = re.compile(
    rb"[013457@$!*](?:(?<=[A-Za-z].)[013457@$!*]{0,3}[A-Za-z]|[A-Za-z]{3})"
)
_PROXIMITY_CHARS = 40


def _words(words: str) -> list[str]:
    return [f" {word} " for word in words.split()]


class ToxicityFeatures:
    """Extracts dense features from text using the built-in and learned lexicons."""

    def __init__(self, learned_terms: Sequence[str]):
        self.learned = tuple(learned_terms)
        self._kinds = dict.fromkeys(learned_terms, "learned")
        for category, words in (
            ABUSE_TERMS | {"second_person": SECOND_PERSON_PRONOUNS}
        ).items():
            self._kinds |= dict.fromkeys(_words(words), category)
        self._lexicon = Lexicon(self._kinds)

    def __call__(self, text: bytes) -> list[float]:
        return list(self.named(text).values())

    def named(self, text: bytes) -> dict[str, float]:
        """Return feature values keyed by name. All are 0 for empty text."""
        stats, plain_text = TextStats(text), plain(text)
        matches = self._offsets(plain_text)
        pronoun_offsets = sorted(matches.pop("second_person"))
        abuse_offsets = set().union(*matches.values())
        num_obfuscations = len(_OBFUSCATION_PATTERN.findall(text))
        return {
            "abusive_words": len(abuse_offsets),
            "distinct_abusive_words": len(
                {word_at(plain_text, offset) for offset in abuse_offsets}
            ),
            "abuse_density": stats.per_word(len(abuse_offsets)),
            **{
                f"{category}_density": stats.per_word(len(offsets))
                for category, offsets in matches.items()
            },
            "second_person_density": stats.per_word(len(pronoun_offsets)),
            "abuse_near_second_person": sum(
                _is_near(offset, pronoun_offsets) for offset in abuse_offsets
            ),
            "capital_share": stats.capital_share,
            "exclamation_rate": stats.per_word(stats.count("!?")),
            "punctuation_share": stats.character_share(string.punctuation),
            "disguise_rate": stats.per_word(num_obfuscations),
            "disguised_abusive_words": (
                len(self._unmasked(text) - abuse_offsets) if num_obfuscations else 0
            ),
        }

    def _offsets(self, plain_text: str) -> dict[str, set[int]]:
        matches = {
            category: set() for category in (*ABUSE_TERMS, "learned", "second_person")
        }
        for offset, entry_index in self._lexicon.find(plain_text):
            matches[self._kinds[self._lexicon.entries[entry_index]]].add(offset)
        return matches

    def _unmasked(self, text: bytes) -> set[int]:
        matches = self._offsets(plain(text.translate(_LEETSPEAK_TABLE)))
        del matches["second_person"]
        return set().union(*matches.values())


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor with its learned lexicon, and the trees fitted on those features."""

    features: ToxicityFeatures
    trees: CalibratedTrees


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: TreeParams = TreeParams(),
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents. ``label`` is 1 for toxic text and 0 otherwise.

    With no usable labels, every text scores 0.5. With only one class, that class is always predicted.
    """
    with scratch_scope():
        sample = sample_labelled_documents(docs, labels, max_rows)
        features = ToxicityFeatures(
            learn_lexicon_entries(sample, _words(" ".join(ABUSE_TERMS.values())))
        )
        feature_matrix, targets = collect_feature_matrix(sample, features)
    return ToxicityModel(
        features, fit_calibrated_trees(feature_matrix, targets, settings)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the calibrated probability that the text is toxic) and ``predicted`` columns.

    Rows are scored independently without a shuffle, so ids and duplicate rows do not affect scores.
    Null text is treated as empty. Empty input returns an empty DataFrame.
    """
    return with_scores(docs, model.features, model.trees.probabilities, threshold)


def _is_near(offset: int, sorted_offsets: list[int]) -> bool:
    index = bisect_left(sorted_offsets, offset - _PROXIMITY_CHARS)
    return (
        index < len(sorted_offsets)
        and sorted_offsets[index] <= offset + _PROXIMITY_CHARS
    )
