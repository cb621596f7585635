"""Incrementally update a session feature table as click exports arrive."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from clickgrove.functions.times import DAY, period_index
from clickgrove.operators import sessions
from clickgrove.operators.clicks import TEXT_COLUMNS, clean_clicks
from clickgrove.operators.joins import MAX_BROADCAST_BYTES
from clickgrove.operators.sessions import DEFAULT_RULE, SESSION_KEY, SessionConfig
from clickgrove.sources.files import SharedPath
from clickgrove.sources.keyed_table import KeyedTable
from clickgrove.sources.scratch import materialize
from clickgrove.sources.tables import columns_ddl
from clickgrove.sources.versions import Version, VersionedFolder
from clickgrove.sources.workspace import Workspace

_ARCHIVE_SCHEMA = f"{columns_ddl(TEXT_COLUMNS, 'string')}, click_ts timestamp"

# Each (profile, cell) pair is broadcast as an 8-byte hash.
MAX_BROADCAST_CELLS = MAX_BROADCAST_BYTES // 8


class IncrementalSessions:
    """An incremental session table whose ``read`` matches ``session_features`` over all exports applied so far.

    The stored table, keyed by ``session_id``, also holds each session's full time span and the sessions that
    start with a playback. This allows renumbering a profile's sessions without reading its historical clicks.
    Clicks are re-read only for sessions that a new click falls within or extends.
    """

    def __init__(
        self, workspace: Workspace, name: str, rule: SessionConfig = DEFAULT_RULE
    ):
        self._spark = workspace.spark
        self._rule = rule
        self._archive = VersionedFolder(workspace.root / "click_archives" / name)
        stored_rule = (self._archive.folder / "rule.json").read_or_create_json(
            lambda: asdict(rule)
        )
        if stored_rule != asdict(rule):
            raise ValueError(
                f"The sessions of {name!r} follow another rule: {stored_rule}."
            )
        schema = (
            "session_id string, profile_name string, session_idx bigint, source string, "
            "first_click timestamp, last_click timestamp, first_playback_ts timestamp, n_clicks_total bigint, "
            f"{columns_ddl(rule.count_columns, 'bigint')}, session_start timestamp, session_end timestamp, "
            "session_duration_sec bigint, hour_of_day int, day_of_week int, had_playback int"
        )
        self._table = KeyedTable(workspace, name, schema, ["session_id"])

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(isnotnull("n_clicks"))
            .select(*self._rule.feature_columns)
        )

    def applied_exports(self) -> list[int]:
        """Return the export numbers applied to the table, in arrival order."""
        return [
            export.note["export_no"]
            for export in self._archived()[: self._table.last_batch() or 0]
        ]

    def apply(self, export_no: int, raw_clicks: DataFrame) -> None:
        """Ingest an export idempotently and apply any updates left pending by an interrupted run."""
        archived = self._archived()
        if all(export.note["export_no"] != export_no for export in archived):
            archived.append(self._add_to_archive(export_no, raw_clicks))
        for n_exports in range((self._table.last_batch() or 0) + 1, len(archived) + 1):
            self._update(archived[:n_exports])

    def _archived(self) -> list[Version]:
        return [self._archive.get(version_no) for version_no in self._archive.numbers()]

    def _add_to_archive(self, export_no: int, raw_clicks: DataFrame) -> Version:
        """Archive an export's clicks partitioned by day and record the days in the version metadata."""
        clicks = clean_clicks(raw_clicks).select(
            *TEXT_COLUMNS, "click_ts", period_index("click_ts", DAY).alias("day")
        )
        metadata = {"export_no": export_no}

        def write_clicks(uri: str) -> None:
            clicks.hint("rebalance", "day").write.partitionBy("day").parquet(uri)
            metadata["days"] = sorted(
                int(name.removeprefix("day="))
                for name in SharedPath(self._spark, uri).names("day=")
            )

        return self._archive.add(write_clicks, metadata)

    def _clicks(
        self, exports: list[Version], days: Container[int] | None = None
    ) -> DataFrame:
        partition_paths = [
            f"{export.data_uri}/day={day}"
            for export in exports
            for day in export.note["days"]
            if days is None or day in days
        ]
        return self._spark.read.schema(_ARCHIVE_SCHEMA).parquet(*partition_paths)

    def _update(self, exports: list[Version]) -> None:
        """Apply the last of ``exports`` to the table, which must already reflect the earlier ones."""
        new_clicks = self._clicks(exports[-1:])
        # Materialize to avoid recomputing the spans for the lookup's key range, its profiles and session numbering.
        new_spans = materialize(sessions.click_spans(new_clicks, self._rule))
        spans = materialize(self._affected_spans(new_spans))
        touched_sessions = sessions.merge_spans(spans.filter("is_touched"))
        clicks = self._with_old_clicks(
            new_clicks,
            exports[:-1],
            spans.filter("is_touched AND stored_idx IS NOT NULL"),
        )
        updates = (
            sessions.add_session_features(clicks, touched_sessions, self._rule)
            .unionByName(
                touched_sessions.filter(~sessions.precedes_playback("first_click")),
                allowMissingColumns=True,
            )
            .unionByName(
                spans.filter("NOT is_touched AND session_idx != stored_idx"),
                allowMissingColumns=True,
            )
            .withColumn("session_id", sessions.session_id())
        )
        # Session indices are contiguous, so merging sessions leaves only a profile's trailing IDs to delete.
        self._table.upsert(
            updates,
            exports[-1].number,
            deleted_keys=spans.filter("stored_idx > n_sessions"),
        )

    def _with_old_clicks(
        self,
        new_clicks: DataFrame,
        exports: list[Version],
        reopened_sessions: DataFrame,
    ) -> DataFrame:
        """Union ``new_clicks`` with a superset of the clicks in ``exports`` needed to recompute ``reopened_sessions``.

        Only those sessions' day partitions are read. If their cells fit the broadcast limit, a semi join filters out
        unrelated clicks early. Otherwise, or on a hash collision, the later join to sessions removes them.
        """
        cells = sessions.explode_cells_until_playback(reopened_sessions, self._rule)
        cutoff_ts = coalesce("first_playback_ts", "last_click")
        days = sequence(period_index("first_click", DAY), period_index(cutoff_ts, DAY))
        # Explode a session's days on its first cell only, so one pass yields both the cell count and the days.
        is_first_cell = col("cell") == self._rule.cell("first_click")
        cell_days = cells.select(
            posexplode_outer(when(is_first_cell, days)).alias("day_no", "day")
        ).fillna(0, ["day_no"])
        n_cells, touched_days = cell_days.agg(
            count_if(col("day_no") == 0), collect_set("day")
        ).first()
        if not n_cells:
            return new_clicks
        old_clicks = self._clicks(exports, set(touched_days))
        if n_cells <= MAX_BROADCAST_CELLS:
            cell_hashes = broadcast(
                cells.select(xxhash64("profile_name", "cell").alias("wanted"))
            )
            join_condition = xxhash64(
                "profile_name", self._rule.cell("click_ts")
            ) == col("wanted")
            old_clicks = old_clicks.join(cell_hashes, join_condition, "left_semi")
        return new_clicks.unionByName(old_clicks)

    def _affected_spans(self, new_spans: DataFrame) -> DataFrame:
        """Assign session indices and return the new spans plus the stored sessions they merge with or renumber."""
        stored = self._table.lookup(new_spans.select("profile_name")).withColumnRenamed(
            "session_idx", "stored_idx"
        )
        spans = sessions.assign_session_indices(
            stored.unionByName(new_spans, allowMissingColumns=True), self._rule
        )
        window_columns = {
            "is_touched": bool_or(isnull("stored_idx")).over(
                Window.partitionBy(*SESSION_KEY)
            ),
            "n_sessions": F.max("session_idx").over(Window.partitionBy("profile_name")),
        }
        return spans.withColumns(window_columns).filter(
            "is_touched OR session_idx != stored_idx"
        )
