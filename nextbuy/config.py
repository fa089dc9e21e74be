"""Configuration shared by all jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any, Self

import yaml

from nextbuy.models.model import BoostingParams
from nextbuy.operators.boosting import TrainerOptions
from nextbuy.operators.features import DEFAULT_DROPPED_COLUMNS, DEFAULT_TARGET
from nextbuy.operators.holdout import DEFAULT_PARALLEL_FITS
from nextbuy.operators.search import SearchSpace
from nextbuy.operators.split import DEFAULT_SEED
from nextbuy.sources import schemas

MODEL_TABLES = ("model_versions", "model_encoders", "model_trees", "model_vocabularies")
INPUT_TABLES = (
    "training_customers",
    "scoring_customers",
    "scoring_changes",
    "published_scores",
    "score_history",
    "holdout_scores",
    "purchases",
    "campaign_contacts",
    *MODEL_TABLES,
)
OUTPUT_TABLES = (
    *(
        "training_features",
        "scoring_features",
        "category_vocabulary",
        "purchase_snapshot",
    ),
    *("accepted_customers", "quarantined_customers"),
    *("tuning_trials", "adaptive_trials", "halving_trials", "experiment_runs"),
    *("cross_validated_scores", "baseline_scores"),
    *("exported_model_versions", "exported_model_encoders", "exported_model_trees"),
    *("predictions", "version_scores", "daily_predictions", "campaign_lists"),
    *("sigmoid_corrections", "isotonic_steps", "calibrated_predictions"),
    *("score_timeline", "observed_outcomes", "campaign_send_lists", "campaign_groups"),
    *(
        "feature_log",
        "quarantined_changes",
        "score_log",
        "live_predictions",
        "scoring_monitor",
    ),
    *("flip_inputs", "label_flips", "conversion_inputs", "conversions", "live_lift"),
)
DEFAULT_STREAM_OPTIONS = {"maxBytesPerTrigger": str(32 * 2**30)}


@dataclass(frozen=True)
class Config:
    """Where the tables are and how models are trained. ``config.example.yaml`` shows each field.

    Attributes:
        data_dir: Holds the input tables, each as ``<name>.parquet``.
        output_dir: Receives output tables, models and job state. Without it, every job gets a new
            folder under ``spark.checkpoint.dir`` and so starts from nothing.
        tables: Other locations for single tables, as a path or as ``catalog.schema.table``.
        table_format: The format in which catalog tables are written.
        target_column: The 0/1 outcome to predict, in any spelling.
        dropped_columns: Columns that must not reach a model, in any spelling.
        model_name: The name under which newly trained models are registered.
        model_handle: The JSON file that names the version to score with.
        seed: Seeds the holdout, searches, permutations and resamples.
        settings: How to boost while no search has saved better settings.
        trainer: The bins per feature, and any limit on leaf weights. Searches leave these alone.
        search_space: The settings that searches draw from.
        parallel_fits: How many models are fitted at once by searches and cross-validation.
        change_schema: The columns of the change feed in DDL, for the jobs that stream it.
        stream_interval: How often streams look for input, such as ``1 minute``. Without it, a
            stream works through what has arrived and then stops.
        stream_options: Options for stream sources, which bound the size of a batch.
        stream_buckets: Into how many partitions streams deal tables by customer. A stream keeps
            the number that it first ran with.
    """

    data_dir: str | None = None
    output_dir: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    table_format: str = "parquet"
    target_column: str = DEFAULT_TARGET
    dropped_columns: Sequence[str] = DEFAULT_DROPPED_COLUMNS
    model_name: str = "next_purchase"
    model_handle: str | None = None
    seed: int = DEFAULT_SEED
    settings: BoostingParams = field(default_factory=BoostingParams)
    trainer: TrainerOptions = field(default_factory=TrainerOptions)
    search_space: SearchSpace = field(default_factory=SearchSpace)
    parallel_fits: int = DEFAULT_PARALLEL_FITS
    change_schema: str = schemas.CHANGES
    stream_interval: str | None = None
    stream_options: Mapping[str, str] = field(
        default_factory=DEFAULT_STREAM_OPTIONS.copy
    )
    stream_buckets: int = 16

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.tables) - {*INPUT_TABLES, *OUTPUT_TABLES}):
            raise ValueError(f"unknown table names: {unknown}")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        """Build a config from a mapping, raising an error on unknown keys."""
        if unknown := sorted(set(values) - {option.name for option in fields(cls)}):
            raise ValueError(f"unknown configuration keys: {unknown}")
        nested = {
            "settings": BoostingParams(**values.get("settings", {})),
            "trainer": TrainerOptions(**values.get("trainer", {})),
            "search_space": SearchSpace(**values.get("search_space", {})),
        }
        return cls(**{**values, **nested})

    @classmethod
    def from_yaml(cls, path: str | Path) -> Self:
        """Load a config from a YAML file."""
        return cls.from_mapping(
            yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        )
