"""Encode customer rows as numeric feature vectors for tree models."""

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from nextbuy.functions.buckets import category_index
from nextbuy.functions.fill import (
    fill_missing_numeric,
    fill_missing_string,
    is_number,
    is_text,
)


class CategoryTable:
    """Lookup table for a high-cardinality feature, joined to rows to get their category indices.

    Tasks only need encoded values, so the DataFrame is excluded when the model is pickled.
    """

    def __init__(self, vocabulary: DataFrame, feature: str, size: int):
        feature_vocabulary = vocabulary.filter(col("feature") == feature)
        self.entries = feature_vocabulary.select(
            "feature", "category", "category_index"
        )
        self.feature = feature
        self.size = size
        self.index_column = f"_index_{uuid.uuid4().hex}"

    def __len__(self) -> int:
        return self.size

    def __getstate__(self) -> dict[str, Any]:
        return vars(self) | {"entries": None}


@dataclass(frozen=True)
class FeatureSlot:
    """One position in the vector: a numeric feature, or a categorical one with its categories."""

    feature: str
    categories: tuple[str, ...] | CategoryTable | None = None

    @property
    def is_text(self) -> bool:
        """Whether the slot holds a category index rather than a numeric value."""
        return self.categories is not None

    @property
    def is_joined(self) -> bool:
        """Whether the slot's categories are stored in a lookup table."""
        return isinstance(self.categories, CategoryTable)

    @property
    def listed(self) -> tuple[str, ...] | None:
        """The inline categories: empty if they are in a lookup table, None for a numeric slot."""
        return () if self.is_joined else self.categories

    def value(self) -> Column:
        """Return the encoded column. Unseen categories map to the index after the last category."""
        if self.is_joined:
            unseen_index = lit(len(self.categories))
            return coalesce(self.categories.index_column, unseen_index).cast("double")
        if self.is_text:
            return category_index(
                fill_missing_string(self.feature), self.categories
            ).cast("double")
        return fill_missing_numeric(self.feature)

    def is_unseen(self) -> Column:
        """Return a boolean column flagging out-of-vocabulary values of a categorical slot."""
        return self.value() == len(self.categories)


@dataclass(frozen=True)
class FeatureEncoder:
    """The ordered slots of a feature vector. Encoding fills missing values and does no fitting."""

    slots: tuple[FeatureSlot, ...]

    def to_records(self) -> list[dict[str, Any]]:
        """Serialize the encoder as one record per slot."""
        return [
            {"slot": index, "feature": slot.feature, "categories": slot.listed}
            for index, slot in enumerate(self.slots)
        ]

    @property
    def features(self) -> list[str]:
        """The feature names, in slot order."""
        return [slot.feature for slot in self.slots]

    @property
    def text_slots(self) -> list[FeatureSlot]:
        """The slots that hold category indices."""
        return [slot for slot in self.slots if slot.is_text]

    @property
    def tables(self) -> list[CategoryTable]:
        """The category lookup tables that must be joined before encoding."""
        return [slot.categories for slot in self.slots if slot.is_joined]

    @property
    def index_columns(self) -> list[str]:
        """The index columns added by the lookup table joins."""
        return [table.index_column for table in self.tables]

    @property
    def slot_names(self) -> list[str]:
        """The names of the encoded columns: ``f0``, ``f1`` and so on."""
        return [f"f{index}" for index in range(len(self.slots))]

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if any feature is missing from the schema or has the wrong type."""
        errors = []
        for slot in self.slots:
            expected_type, is_compatible = (
                ("text", is_text) if slot.is_text else ("a number", is_number)
            )
            if slot.feature not in schema.names:
                errors.append(f"{slot.feature} is missing")
            elif not is_compatible(schema[slot.feature]):
                actual_type = schema[slot.feature].dataType.simpleString()
                errors.append(f"{slot.feature} is {actual_type}, not {expected_type}")
        if errors:
            raise ValueError(f"the input does not fit the model: {'; '.join(errors)}")

    def columns(self) -> list[Column]:
        """Return the encoded column expressions. The input must already have ``index_columns``."""
        return [
            slot.value().alias(name) for slot, name in zip(self.slots, self.slot_names)
        ]
