"""Model registry: versioned storage for forests and the metadata needed for inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, translate
from pyspark.sql.types import NumericType

from clickgrove.ml.forest import Forest, require_broadcast_size
from clickgrove.operators.encoding import OneHotEncoding
from clickgrove.session import map_concurrently
from clickgrove.sources.files import SharedPath
from clickgrove.sources.small import collect_bounded
from clickgrove.sources.tables import TREE_NODES
from clickgrove.sources.versions import VersionedFolder
from clickgrove.sources.workspace import Workspace

LATEST = "latest"
MAX_VERSIONS = 10_000

_SOURCE_PREFIX = "source_"


class ModelNotFound(LookupError):
    """The requested model or model version does not exist at the given location."""


class SignatureMismatch(ValueError):
    """A feature column required by the model is missing or not numeric."""


@dataclass(frozen=True)
class Model:
    """A forest with its encoding, class names and metadata. The feature names define the model signature."""

    forest: Forest
    encoding: OneHotEncoding | None = None
    class_names: Sequence[str] = ()
    facts: Mapping[str, Any] = field(default_factory=dict)
    version: int | None = None

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.forest.feature_names

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any missing indicator columns to ``df``, then validate its schema against the model signature."""
        columns = df.columns
        indicators = {
            name: value
            for name, value in self._indicators(columns).items()
            if name not in columns
        }
        prepared = df.withColumns(indicators) if indicators else df
        numeric_columns = {
            column.name
            for column in prepared.schema
            if isinstance(column.dataType, NumericType)
        }
        if missing := [
            name for name in self.feature_names if name not in numeric_columns
        ]:
            raise SignatureMismatch(
                f"The model needs these numeric columns: {', '.join(missing)}."
            )
        return prepared

    def _indicators(self, columns: Sequence[str]) -> dict[str, Column]:
        if self.encoding is not None:
            return self.encoding.indicators() if self.encoding.column in columns else {}
        # Exported forests store no levels. Feature source_X indicates source X, with spaces replaced by '_'.
        source = translate("source", " ", "_")
        names = [
            name
            for name in self.feature_names
            if name.startswith(_SOURCE_PREFIX) and "source" in columns
        ]
        return {
            name: source.eqNullSafe(name.removeprefix(_SOURCE_PREFIX)).cast("int")
            for name in names
        }


class ModelStore:
    """Saves and loads the versions of one model in a self-contained directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(SharedPath(spark, str(path)))

    @classmethod
    def registered(cls, workspace: Workspace, name: str) -> ModelStore:
        return cls(workspace.spark, (workspace.root / "models" / name).uri)

    def versions(self) -> list[int]:
        return list(self._versions.numbers())

    def save(self, model: Model, idempotency_key: str | None = None) -> Model:
        """Save ``model`` as the next version, keeping older ones, and return it with its version number.

        Jobs that may be rerun should pass an ``idempotency_key``. If the latest version has the same key,
        nothing is written and that version is returned.
        """
        latest = self._versions.latest()
        if idempotency_key and latest and latest.note["once_per"] == idempotency_key:
            return self.load(latest.number)
        metadata = {
            "feature_names": model.feature_names,
            "n_nodes": model.forest.n_nodes,
            "encoding": model.encoding and asdict(model.encoding),
            "class_names": model.class_names,
            "facts": model.facts,
            "once_per": idempotency_key,
        }
        version = self._versions.add(
            model.forest.to_trees(self._spark).write.parquet, metadata
        )
        return replace(model, version=version.number)

    def load(self, version: int | str = LATEST) -> Model:
        stored = self._versions.get(
            _resolve_version(
                version, self.versions(), f"in {self._versions.folder.uri}"
            )
        )
        metadata = stored.note
        trees = self._spark.read.schema(f"tree_id bigint, nodes {TREE_NODES}").parquet(
            stored.data_uri
        )
        return Model(
            forest=Forest.from_trees(
                trees, metadata["feature_names"], metadata["n_nodes"]
            ),
            encoding=metadata["encoding"] and OneHotEncoding(**metadata["encoding"]),
            class_names=tuple(metadata["class_names"]),
            facts=metadata["facts"],
            version=stored.number,
        )


class ExportedModels:
    """Loads the versions of one model from a registry export, a table with one row per tree."""

    def __init__(self, forest_trees: DataFrame, name: str):
        self._name = name
        self._trees = forest_trees.filter(col("model_name") == name)
        sizes = self._trees.groupBy("model_version", "feature_names").agg(
            F.sum(size("nodes"))
        )
        self._catalog = {
            row[0]: row[1:]
            for row in collect_bounded(sizes, MAX_VERSIONS, f"versions of {name}")
        }

    def versions(self) -> list[int]:
        return sorted(self._catalog)

    def load(self, version: int | str = LATEST) -> Model:
        version_no = _resolve_version(version, self.versions(), f"named {self._name!r}")
        trees = self._trees.filter(col("model_version") == version_no)
        return Model(
            Forest.from_trees(trees, *self._catalog[version_no]), version=version_no
        )

    def load_all(self) -> list[Model]:
        """Load all versions. Their combined node count must be within the broadcast limit for one forest."""
        require_broadcast_size(sum(n_nodes for _, n_nodes in self._catalog.values()))
        return map_concurrently(self._trees.sparkSession, self.load, self.versions())


def _resolve_version(
    version: int | str, available: Sequence[int], description: str
) -> int:
    if not available:
        raise ModelNotFound(f"There is no model {description}.")
    if version != LATEST and str(version) not in map(str, available):
        raise ModelNotFound(
            f"The model {description} has no version {version!r}, only {list(available)}."
        )
    return available[-1] if version == LATEST else int(version)
