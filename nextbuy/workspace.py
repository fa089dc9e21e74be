"""Binds a config to a Spark session, giving jobs access to tables, metadata and the registry."""

import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nextbuy.columns import PREDICTION_COLUMNS
from nextbuy.config import INPUT_TABLES, MODEL_TABLES, Config
from nextbuy.functions.names import clean_name, sanitize_column_names
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.operators.features import FeatureRules, filter_labelled
from nextbuy.sources.files import Location
from nextbuy.sources.registry import ModelRegistry, ModelTables, ModelVersion
from nextbuy.sources.run_log import RunLog
from nextbuy.sources.scratch import get_checkpoint_dir
from nextbuy.sources.tables import PathTable, Table, open_table

logger = logging.getLogger(__name__)

# A job's argument after the session: a full config, or just the input data directory.
ConfigSource = Config | str | os.PathLike


class Workspace:
    """Resolves logical names to storage locations. The constructor reads and writes no data."""

    def __init__(self, spark: SparkSession, source: ConfigSource):
        config = (
            source if isinstance(source, Config) else Config(data_dir=os.fspath(source))
        )
        if not config.output_dir:
            default_output = get_checkpoint_dir(spark) / f"nextbuy-{uuid.uuid4().hex}"
            logger.info(
                "No output_dir is configured; any output goes to %s",
                default_output.path,
            )
            config = replace(config, output_dir=default_output.path)
        self.spark = spark
        self.config = config
        self.output = Location(spark, config.output_dir)
        self.rules = FeatureRules(
            clean_name(config.target_column),
            tuple(map(clean_name, config.dropped_columns)),
        )

    def table(self, name: str) -> Table:
        """Resolve an input or output table by name."""
        if name in self.config.tables:
            return open_table(
                self.spark, self.config.tables[name], self.config.table_format
            )
        if name not in INPUT_TABLES:
            return PathTable(self.output / name)
        if not self.config.data_dir:
            raise ValueError(f"set data_dir, or the location of {name} under tables")
        return PathTable(Location(self.spark, self.config.data_dir) / f"{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether an input table has a configured location and exists there."""
        is_configured = bool(self.config.data_dir) or name in self.config.tables
        return is_configured and self.table(name).exists()

    def folder(self, name: str) -> Location:
        """Return the base directory of a stream's tables. It must be a path, not a catalog name."""
        table = self.table(name)
        if not isinstance(table, PathTable):
            raise ValueError(f"the location of {name} must be a path")
        return table.location

    def read(self, name: str) -> DataFrame:
        """Read a table and sanitize its column names."""
        return sanitize_column_names(self.table(name).read())

    def read_labelled(self, name: str) -> DataFrame:
        """Read only the labelled rows of a table."""
        return filter_labelled(self.read(name), self.rules.target)

    def read_all_runs(self) -> DataFrame:
        """Return the union of historical and published scores."""
        history_df = self.read("score_history")
        published_df = self.read("published_scores")
        return history_df.select(*PREDICTION_COLUMNS).union(
            published_df.select(*PREDICTION_COLUMNS)
        )

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location of a stream."""
        return self.output / "checkpoints" / stream_name

    @cached_property
    def registry(self) -> ModelRegistry:
        """The model registry in the output directory. It also serves models from input tables."""
        handle_path = self.config.model_handle
        imported_tables = None
        if self.config.data_dir or set(MODEL_TABLES) & set(self.config.tables):
            *required_names, optional_name = MODEL_TABLES
            vocabularies = (
                self.table(optional_name) if self.has(optional_name) else None
            )
            imported_tables = ModelTables(
                *map(self.table, required_names), vocabularies
            )
        return ModelRegistry(
            self.output / "models",
            (
                Location(self.spark, handle_path)
                if handle_path
                else self.output / "model_handle.json"
            ),
            imported_tables,
        )

    @cached_property
    def run_log(self) -> RunLog:
        """The experiment log of all tuning trials and training runs."""
        return RunLog(self.table("experiment_runs"))

    def register(
        self, model: BoostedTreeModel, name: str, metrics: Mapping[str, Any]
    ) -> ModelVersion:
        """Register a model as the next version of ``name`` and log its training run."""
        version = self.registry.register(model, name, metrics)
        self.run_log.add({**metrics, **asdict(version)})
        return version

    def best_settings(self) -> BoostingParams:
        """Return the best hyperparameters from the last search, falling back to the config."""
        saved_params = self._best_settings.read_json()
        return BoostingParams(**saved_params) if saved_params else self.config.settings

    def save_best_settings(self, params: BoostingParams) -> None:
        """Save the best hyperparameters from a search for training jobs to use."""
        self._best_settings.write_json(asdict(params))

    @property
    def _best_settings(self) -> Location:
        return self.output / "best_settings.json"
