"""Versioned model registry, with a handle file that pins the version used for scoring."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nextbuy.columns import MODEL_VERSION_COL
from nextbuy.functions.time import utc_now_iso
from nextbuy.models.encoder import CategoryTable, FeatureEncoder, FeatureSlot
from nextbuy.models.model import BoostedTreeModel, BoostingParams
from nextbuy.models.tree import Tree
from nextbuy.operators.vocabulary import get_vocabulary
from nextbuy.session import run_concurrently
from nextbuy.sources import schemas
from nextbuy.sources.files import Location
from nextbuy.sources.small import collect_small, small_frame
from nextbuy.sources.tables import PathTable, Table

READY = "READY"
PENDING = "PENDING_REGISTRATION"

_PARALLEL_LOADS = 8
_METADATA_FILE = "version.json"
_HANDLE_FIELDS = ("model_name", "model_version", "model_uri", "run_id")


class ModelNotReadyError(RuntimeError):
    """The requested model version does not exist or was never fully saved."""


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a model version, available without loading the model."""

    model_name: str
    model_version: int
    status: str
    model_uri: str
    run_id: str
    registered_at: str
    max_depth: int
    learning_rate: float
    n_estimators: int
    base_margin: float
    metrics: Mapping[str, Any] = field(default_factory=dict, compare=False)

    @property
    def settings(self) -> BoostingParams:
        """The hyperparameters used to train this version."""
        return BoostingParams(self.max_depth, self.learning_rate, self.n_estimators)

    def require_ready(self) -> None:
        """Raise ``ModelNotReadyError`` unless the version was fully saved."""
        if self.status != READY:
            raise ModelNotReadyError(
                f"version {self.model_version} of {self.model_name} is {self.status}"
            )


class ModelTables(NamedTuple):
    """Model export tables, with one row per version, encoder slot, tree and category respectively.

    ``vocabularies`` is only needed for features with too many categories to store inline.
    """

    versions: Table
    encoders: Table
    trees: Table
    vocabularies: Table | None = None


class ModelRegistry:
    """Registry of versions stored under ``<root>/<model name>/<number>``, plus read-only imports.

    Each version bundles its encoder, vocabulary and trees to prevent mismatches at scoring time.
    """

    def __init__(
        self, root: Location, handle: Location, imported: ModelTables | None = None
    ):
        self.root = root
        self.handle = handle
        self.imported = imported

    def versions(self, name: str) -> list[ModelVersion]:
        """Return all versions of the named model, oldest first, regardless of status."""
        model_dir = self.root / name
        records = (
            (model_dir / version_number / _METADATA_FILE).read_json()
            for version_number in model_dir.names()
        )
        versions = [ModelVersion(**record) for record in records if record]
        versions += [
            version for version in self._imported_pins if version.model_name == name
        ]
        return sorted(versions, key=lambda version: version.model_version)

    def ready_versions(self, name: str) -> list[ModelVersion]:
        """Return the versions of the named model with status ``READY``."""
        return [version for version in self.versions(name) if version.status == READY]

    def production_name(self) -> str:
        """Return the name of the pinned imported model, falling back to the handle's model."""
        names = [
            version.model_name
            for version, is_pinned in self._imported_pins.items()
            if is_pinned
        ]
        return names[0] if len(names) == 1 else self.pinned().model_name

    def pinned(self, name: str | None = None) -> ModelVersion:
        """Return the version used for scoring: the handle's, falling back to the pinned import.

        If ``name`` is given, only consider that model. Raise unless exactly one version matches.
        """
        handle = self.handle.read_json()
        if handle and name in (None, handle["model_name"]):
            versions = self.versions(handle["model_name"])
            matches = [
                v for v in versions if v.model_version == handle["model_version"]
            ]
        else:
            pinned_imports = (
                version
                for version, is_pinned in self._imported_pins.items()
                if is_pinned
            )
            matches = [
                version
                for version in pinned_imports
                if name in (None, version.model_name)
            ]
        if len(matches) != 1:
            raise ModelNotReadyError(
                f"expected one pinned version, found {len(matches)}; see {self.handle.path}"
            )
        return matches[0]

    def pin(self, version: ModelVersion) -> None:
        """Point the handle at a ready version."""
        version.require_ready()
        self.handle.write_json(
            {name: getattr(version, name) for name in _HANDLE_FIELDS}
        )

    def register(
        self, model: BoostedTreeModel, name: str, metrics: Mapping[str, Any]
    ) -> ModelVersion:
        """Save a model as the next version of ``name``, marking it ready once fully written."""
        version_number = 1 + max(
            (version.model_version for version in self.versions(name)), default=0
        )
        version_dir = self.root / name / str(version_number)
        pending_version = ModelVersion(
            model_name=name,
            model_version=version_number,
            status=PENDING,
            model_uri=version_dir.path,
            run_id=uuid.uuid4().hex,
            registered_at=utc_now_iso(),
            max_depth=model.settings.max_depth,
            learning_rate=model.settings.learning_rate,
            n_estimators=len(model.trees),
            base_margin=model.base_margin,
            metrics=dict(metrics),
        )
        (version_dir / _METADATA_FILE).write_json(
            asdict(pending_version), replace=False
        )

        for part, part_df in self._model_rows(model, version_number).items():
            part_df.write.parquet((version_dir / part).path)

        ready_version = replace(pending_version, status=READY)
        (version_dir / _METADATA_FILE).write_json(asdict(ready_version))
        return ready_version

    def load(self, version: ModelVersion) -> BoostedTreeModel:
        """Load a version's encoder and trees; raise if it is not ready."""
        version.require_ready()
        rows = self._stored_rows(version, "trees", schemas.MODEL_TREES)
        rows.sort(key=lambda row: row["tree_no"])
        trees = tuple(Tree.from_records(row["nodes"]) for row in rows)
        return BoostedTreeModel(
            self.load_encoder(version), version.base_margin, trees, version.settings
        )

    def load_all(self, versions: Sequence[ModelVersion]) -> dict[int, BoostedTreeModel]:
        """Load several ready versions of one model concurrently, keyed by version number."""
        models = run_concurrently(self.root.spark, self.load, versions, _PARALLEL_LOADS)
        return {
            version.model_version: model for version, model in zip(versions, models)
        }

    def load_pinned(self) -> tuple[ModelVersion, BoostedTreeModel]:
        """Return the pinned version and its loaded model; raise if it is not ready."""
        version = self.pinned()
        return version, self.load(version)

    def load_encoder(self, version: ModelVersion) -> FeatureEncoder:
        """Load a version's feature encoder without its trees."""
        rows = self._stored_rows(version, "encoders", schemas.MODEL_ENCODERS)
        if not rows:
            raise ModelNotReadyError(f"{version.model_uri} has no saved encoder")
        rows.sort(key=lambda row: row["slot"])
        return FeatureEncoder(
            tuple(self._slot(version, r["feature"], r["categories"]) for r in rows)
        )

    def export(self, version: ModelVersion, tables: ModelTables) -> None:
        """Overwrite ``tables`` with one ready version, pinned, for another registry to import."""
        for part, part_df in self._model_rows(
            self.load(version), version.model_version
        ).items():
            getattr(tables, part).replace(part_df)
        registered_at = datetime.fromisoformat(version.registered_at).replace(
            tzinfo=None
        )
        record = asdict(version) | {"registered_at": registered_at, "pinned": True}
        tables.versions.replace(
            small_frame(self.root.spark, [record], schemas.MODEL_VERSIONS)
        )

    def _model_rows(
        self, model: BoostedTreeModel, version_number: int
    ) -> dict[str, DataFrame]:
        slot_records = (
            {MODEL_VERSION_COL: version_number, **slot}
            for slot in model.encoder.to_records()
        )
        tree_records = (
            {
                MODEL_VERSION_COL: version_number,
                "tree_no": tree_no,
                "nodes": tree.to_records(),
            }
            for tree_no, tree in enumerate(model.trees)
        )
        vocabulary_df = get_vocabulary(self.root.spark, model.encoder)
        return {
            "vocabularies": vocabulary_df.select(
                lit(version_number).cast("bigint").alias(MODEL_VERSION_COL), "*"
            ),
            "encoders": small_frame(
                self.root.spark, slot_records, schemas.MODEL_ENCODERS
            ),
            "trees": small_frame(self.root.spark, tree_records, schemas.MODEL_TREES),
        }

    def _slot(
        self, version: ModelVersion, feature: str, inline_categories: list[str] | None
    ) -> FeatureSlot:
        if inline_categories is None:
            return FeatureSlot(feature)
        table = self._table(version, "vocabularies")
        if inline_categories or table is None:
            return FeatureSlot(feature, tuple(inline_categories))
        vocabulary_df = table.read(schemas.MODEL_VOCABULARIES).filter(
            (col(MODEL_VERSION_COL) == version.model_version)
            & (col("feature") == feature)
        )
        return FeatureSlot(
            feature, CategoryTable(vocabulary_df, feature, vocabulary_df.count())
        )

    def _stored_rows(self, version: ModelVersion, part: str, schema: str) -> list[dict]:
        part_df = self._table(version, part).read(schema)
        return collect_small(
            part_df.filter(col(MODEL_VERSION_COL) == version.model_version)
        )

    def _table(self, version: ModelVersion, part: str) -> Table | None:
        if version in self._imported_pins:
            return getattr(self.imported, part)
        return PathTable(
            self.root / version.model_name / str(version.model_version) / part
        )

    @cached_property
    def _imported_pins(self) -> dict[ModelVersion, bool]:
        if self.imported is None or not self.imported.versions.exists():
            return {}
        pinned_by_version = {}
        for row in collect_small(self.imported.versions.read(schemas.MODEL_VERSIONS)):
            is_pinned = row.pop("pinned")
            row["registered_at"] = f"{row['registered_at'].isoformat()}+00:00"
            pinned_by_version[ModelVersion(**row)] = is_pinned
        return pinned_by_version
