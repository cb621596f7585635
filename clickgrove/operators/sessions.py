"""Sessionization of cleaned clicks, and session features without target leakage.

Clicks may be heavily skewed towards one profile or session, so a hot key is never sorted in a single task.
Time is bucketed into *cells* no longer than the inactivity gap, so a profile's clicks in one cell always belong
to the same session. Clicks are pre-aggregated into *spans*, one per profile, cell and source. A profile's span
count is bounded by the time range regardless of click volume, and the window that numbers sessions runs on spans
only. Clicks are then joined to sessions on cell and profile, and large sessions are aggregated in hash buckets
called *slices*.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    collect_set,
    concat_ws,
    count,
    count_if,
    dayofweek,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from clickgrove.functions.times import (
    DAY,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
    utc_hour,
)
from clickgrove.operators.joins import join_null_safe
from clickgrove.operators.ordering import (
    RANGE_COLUMN,
    accumulate,
    preceding_rows_window,
    join_range_offsets,
    assign_range_ids,
)
from clickgrove.sources.scratch import materialize

# Maps each feature name to the navigation action it counts.
COUNTED_ACTIONS = {
    "n_search": "search",
    "n_moviedetails": "movieDetails",
    "n_browsetitles": "browseTitles",
    "n_browsegallery": "browseTitlesGallery",
    "n_postplay": "postPlay",
    "n_profilesgate": "profilesGate",
}

SESSION_KEY = ("profile_name", "session_idx")

# Target number of clicks per session slice. Bounds the size of each slice's sets of distinct URLs and actions.
CLICKS_PER_SLICE = 10_000

# Maximum session size for computing running counts with a single window. The window copies the set of URLs seen
# so far at every click, so its cost is quadratic in the session length.
CLICKS_PER_WINDOW = 250

_SESSION_FACTS = (*SESSION_KEY, "source", "first_click", "first_playback_ts")
_INSTANT = (*_SESSION_FACTS, "click_ts")
_DISTINCT_COUNTS = {
    "n_distinct_actions": "navigation_level",
    "n_distinct_urls": "webpage_url",
}


@dataclass(frozen=True)
class SessionConfig:
    """Sessionization settings: the inactivity gap, the goal action and the actions to count."""

    gap_minutes: int = 30
    goal: str = "playback"
    counted_actions: Mapping[str, str] = field(default_factory=COUNTED_ACTIONS.copy)

    def __post_init__(self):
        if self.gap_minutes <= 0:
            raise ValueError("The session gap must be positive.")

    def cell(self, timestamp: Column | str) -> Column:
        return period_index(timestamp, self.gap_minutes * MINUTE)

    def opens_session(self, previous: Column | str, current: Column | str) -> Column:
        """Return true if there is no previous click or the gap, in whole seconds, exceeds the inactivity gap."""
        return coalesce(
            seconds_between(previous, current) > self.gap_minutes * MINUTE, lit(True)
        )

    @property
    def count_columns(self) -> tuple[str, ...]:
        return (
            "n_clicks",
            "n_distinct_actions",
            "n_distinct_urls",
            *self.counted_actions,
        )

    @property
    def feature_columns(self) -> tuple[str, ...]:
        """The columns of the feature table, in order."""
        context = (
            "session_start",
            "session_end",
            "source",
            "session_duration_sec",
            "hour_of_day",
            "day_of_week",
        )
        return (
            "session_id",
            "profile_name",
            *self.count_columns,
            *context,
            "had_playback",
        )


DEFAULT_RULE = SessionConfig()


def session_features(
    clicks: DataFrame, rule: SessionConfig = DEFAULT_RULE
) -> DataFrame:
    """Build one feature row per session from the clicks strictly before its first playback.

    Later clicks would leak the target. Sessions that start with a playback are therefore excluded.
    """
    return add_session_features(clicks, summarize_sessions(clicks, rule), rule).select(
        *rule.feature_columns
    )


def running_features(
    clicks: DataFrame, rule: SessionConfig = DEFAULT_RULE
) -> DataFrame:
    """Compute point-in-time ``session_features`` at each distinct click timestamp, reported as ``session_end``.

    Short sessions use one window, which takes a single shuffle. Long sessions use range-partitioned cumulative
    sums, which take several shuffles but never put a whole session in one task. ``clicks`` is scanned twice.
    """
    sessions = summarize_sessions(clicks, rule).filter(precedes_playback("first_click"))
    joined = _join_session_clicks(clicks, sessions, rule).filter(
        precedes_playback("click_ts")
    )
    is_long = (F.col("n_clicks_total") > CLICKS_PER_WINDOW).alias("is_long")
    session_clicks = materialize(
        joined.select(*_INSTANT, *_DISTINCT_COUNTS.values(), is_long)
    )
    short_session_counts = _running_counts_by_window(
        session_clicks.filter("NOT is_long"), rule
    )
    long_session_counts = _running_counts_by_range(
        materialize(session_clicks.filter("is_long")), rule
    )
    counts = short_session_counts.unionByName(long_session_counts)
    return _with_time_features(
        counts.withColumnRenamed("click_ts", "session_end")
    ).select(*rule.feature_columns)


def usable_sessions(clicks: DataFrame, rule: SessionConfig = DEFAULT_RULE) -> DataFrame:
    """Return the id, start and target of each session in ``session_features``, without a second scan of the clicks."""
    sessions = summarize_sessions(clicks, rule).filter(precedes_playback("first_click"))
    return sessions.select(
        session_id().alias("session_id"),
        F.col("first_click").alias("session_start"),
        _had_playback().alias("had_playback"),
    )


def session_targets(clicks: DataFrame, rule: SessionConfig = DEFAULT_RULE) -> DataFrame:
    """Return every session with its first playback and the number of clicks before it."""
    session_clicks = _join_session_clicks(
        clicks, summarize_sessions(clicks, rule), rule
    )
    counts = session_clicks.groupBy(
        *SESSION_KEY, "first_click", "first_playback_ts", "n_clicks_total"
    ).agg(count_if(precedes_playback("click_ts")).alias("n_clicks_before"))
    return counts.select(
        session_id().alias("session_id"),
        "profile_name",
        F.col("first_click").alias("session_start"),
        "first_playback_ts",
        _had_playback().alias("had_playback"),
        "n_clicks_total",
        "n_clicks_before",
    )


def sessionize(clicks: DataFrame, rule: SessionConfig = DEFAULT_RULE) -> DataFrame:
    """Add ``prev_ts``, ``gap_minutes``, ``session_idx`` and ``session_id`` to every click.

    Each click needs the previous one, so the clicks are sorted within balanced ranges. When a profile crosses a
    range boundary, its last click and session index are carried over from the earlier range.
    """
    order_by = ["click_ts", asc_nulls_last("navigation_level")]
    partitioned = materialize(assign_range_ids(clicks, ["profile_name", *order_by]))
    window = Window.partitionBy(RANGE_COLUMN, "profile_name").orderBy(*order_by)
    n_session_starts = count_if(rule.opens_session("prev_ts", "click_ts")).over(window)
    return (
        join_range_offsets(
            partitioned, _range_boundary_state(partitioned, rule), ["profile_name"]
        )
        .withColumn("prev_ts", coalesce(lag("click_ts").over(window), "carried_click"))
        .withColumn("gap_minutes", seconds_between("prev_ts", "click_ts") / MINUTE)
        .withColumn("session_idx", n_session_starts + coalesce("carried_idx", lit(0)))
        .withColumn("session_id", session_id())
        .drop(RANGE_COLUMN, "carried_click", "carried_idx")
    )


def gap_sensitivity(
    clicks: DataFrame, gaps_minutes: Sequence[int], goal: str = DEFAULT_RULE.goal
) -> DataFrame:
    """Count all sessions, sessions with a playback and usable sessions for each inactivity gap, in one pass."""
    rules = [SessionConfig(gap, goal) for gap in sorted(set(gaps_minutes))]
    preceding_window = preceding_rows_window(["profile_name"], ["first_click"])
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = click_spans(clicks, rules[0], apart_by=()).withColumns(
        {
            "previous_click": F.max("last_click").over(preceding_window),
            "previous_playback": F.max("first_playback_ts").over(preceding_window),
        }
    )
    start_exprs, count_structs = {}, []
    for rule in rules:
        start_column = f"session_start_{rule.gap_minutes}"
        is_new_session = rule.opens_session("previous_click", "first_click")
        start_exprs[start_column] = F.max(
            when(is_new_session, F.col("first_click"))
        ).over(running_window)
        has_prior_playback = coalesce(
            F.col("previous_playback") >= F.col(start_column), lit(False)
        )
        count_structs.append(
            struct(
                lit(rule.gap_minutes).alias("gap_minutes"),
                count_if(is_new_session).alias("n_sessions"),
                count_if(isnotnull("first_playback_ts") & ~has_prior_playback).alias(
                    "n_with_playback"
                ),
                count_if(is_new_session & precedes_playback("first_click")).alias(
                    "n_usable"
                ),
            )
        )
    return (
        spans.withColumns(start_exprs)
        .agg(array(*count_structs).alias("counts"))
        .select(inline("counts"))
    )


def flag_new_profiles(features: DataFrame, n_days: int) -> DataFrame:
    """Add ``is_newcomer``, true for sessions starting less than ``n_days`` after the profile's first in ``features``.

    A profile has at most one session per cell, so the window partition stays small even for a hot profile.
    """
    first_start = F.min("session_start").over(Window.partitionBy("profile_name"))
    return features.withColumn(
        "is_newcomer", seconds_between(first_start, "session_start") < n_days * DAY
    )


def summarize_sessions(clicks: DataFrame, rule: SessionConfig) -> DataFrame:
    """Return each session's index, click count, first and last click, first playback and initial source."""
    return merge_spans(assign_session_indices(click_spans(clicks, rule), rule))


def click_spans(
    clicks: DataFrame, rule: SessionConfig, apart_by: Sequence[str] = ("source",)
) -> DataFrame:
    """Aggregate clicks into one span per profile, cell and ``apart_by`` value. No span crosses a session boundary."""
    playback_ts = when(F.col("navigation_level") == rule.goal, F.col("click_ts"))
    spans = clicks.groupBy(
        "profile_name", rule.cell("click_ts").alias("cell"), *apart_by
    ).agg(
        F.min("click_ts").alias("first_click"),
        F.max("click_ts").alias("last_click"),
        F.min(playback_ts).alias("first_playback_ts"),
        count("*").alias("n_clicks_total"),
    )
    return spans.drop("cell")


def assign_session_indices(spans: DataFrame, rule: SessionConfig) -> DataFrame:
    """Assign ``session_idx`` to spans, which may overlap. A stored session can also be passed as a span."""
    window = Window.partitionBy("profile_name").orderBy("first_click")
    previous_click = F.max("last_click").over(
        preceding_rows_window(["profile_name"], ["first_click"])
    )
    flagged = spans.withColumn(
        "opens", rule.opens_session(previous_click, "first_click")
    )
    return flagged.withColumn("session_idx", count_if("opens").over(window)).drop(
        "opens"
    )


def merge_spans(indexed_spans: DataFrame) -> DataFrame:
    """Merge indexed spans into one per session, taking the source of the first click (the smallest on a tie)."""
    source_sort_key = struct("first_click", isnull("source"), "source")
    return indexed_spans.groupBy(*SESSION_KEY).agg(
        F.min(source_sort_key)["source"].alias("source"),
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
        F.min("first_playback_ts").alias("first_playback_ts"),
        F.sum("n_clicks_total").alias("n_clicks_total"),
    )


def add_session_features(
    clicks: DataFrame, sessions: DataFrame, rule: SessionConfig
) -> DataFrame:
    """Add feature columns to ``sessions``, keeping only sessions with clicks before their first playback."""
    joined = _join_session_clicks(
        clicks, sessions.filter(precedes_playback("first_click")), rule
    )
    return _with_time_features(
        _count_clicks(
            joined.filter(precedes_playback("click_ts")), sessions.columns, rule
        )
    )


def _with_time_features(session_counts: DataFrame) -> DataFrame:
    """Add the session id, the target and the time features derived from ``first_click`` and ``session_end``."""
    return session_counts.withColumns(
        {
            "session_id": session_id(),
            "session_start": F.col("first_click"),
            "session_duration_sec": seconds_between("first_click", "session_end"),
            "hour_of_day": utc_hour("first_click"),
            "day_of_week": dayofweek(utc_date("first_click")),
            "had_playback": _had_playback(),
        }
    )


def explode_cells_until_playback(sessions: DataFrame, rule: SessionConfig) -> DataFrame:
    """Explode each session into one row per ``cell``, up to its first playback or, without one, its last click."""
    last_cell = rule.cell(coalesce("first_playback_ts", "last_click"))
    return sessions.withColumn(
        "cell", explode(sequence(rule.cell("first_click"), last_cell))
    )


def session_id() -> Column:
    """Build the session id as ``<profile>_<index>``, or just the index if the profile is null."""
    return concat_ws("_", *SESSION_KEY)


def precedes_playback(timestamp: str) -> Column:
    return isnull("first_playback_ts") | (F.col(timestamp) < F.col("first_playback_ts"))


def _had_playback() -> Column:
    return isnotnull("first_playback_ts").cast("int")


def _join_session_clicks(
    clicks: DataFrame, sessions: DataFrame, rule: SessionConfig
) -> DataFrame:
    """Join clicks to sessions on profile and the cells from ``explode_cells_until_playback``.

    Both sides grow with the data, so neither is broadcast. Including the cell in the join key distributes a hot
    profile over many keys. If a single cell is skewed, adaptive query execution splits its partition.
    """
    with_cell = clicks.drop("source").withColumn("cell", rule.cell("click_ts"))
    return join_null_safe(
        with_cell,
        explode_cells_until_playback(sessions, rule).hint("merge"),
        ["cell", "profile_name"],
    )


def _count_clicks(
    session_clicks: DataFrame, session_columns: Sequence[str], rule: SessionConfig
) -> DataFrame:
    """Compute ``rule.count_columns`` and ``session_end`` per session with a two-stage aggregation.

    Each URL and each action hashes to one slice of its session, so per-slice distinct counts can be summed. A click
    is emitted to both its URL slice and its action slice. Most sessions have a single slice, and each of their
    cells is shuffled as one row.
    """
    n_slices = ceil(F.col("n_clicks_total") / CLICKS_PER_SLICE)
    url_slice = F.col("url_slice")
    action_slice = F.col("action_slice")
    slice_ids = when(url_slice == action_slice, array(url_slice)).otherwise(
        array(url_slice, action_slice)
    )
    sliced_clicks = session_clicks.withColumns(
        {
            "url_slice": pmod(xxhash64("webpage_url"), n_slices),
            "action_slice": pmod(xxhash64("navigation_level"), n_slices),
        }
    ).withColumn("slice", explode(slice_ids))
    is_url_slice = F.col("slice") == url_slice
    action = when(F.col("slice") == action_slice, F.col("navigation_level"))
    count_exprs = {
        "n_clicks": count_if(is_url_slice),
        "n_distinct_actions": size(collect_set(action)),
        "n_distinct_urls": size(collect_set(when(is_url_slice, F.col("webpage_url")))),
        **{
            name: count_if(action == value)
            for name, value in rule.counted_actions.items()
        },
    }
    slice_counts = sliced_clicks.groupBy(*session_columns, "slice").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("click_ts").alias("session_end"),
    )
    return slice_counts.groupBy(*session_columns).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.max("session_end").alias("session_end"),
    )


def _running_counts_by_window(
    session_clicks: DataFrame, rule: SessionConfig
) -> DataFrame:
    """Compute running counts with one window. Clicks sharing a timestamp are counted together and yield one row."""
    window = Window.partitionBy(*SESSION_KEY).orderBy("click_ts")
    action = F.col("navigation_level")
    count_exprs = {
        "n_clicks": count("*").over(window),
        **{
            name: size(collect_set(col).over(window)).cast("bigint")
            for name, col in _DISTINCT_COUNTS.items()
        },
        **{
            name: count_if(action.eqNullSafe(value)).over(window)
            for name, value in rule.counted_actions.items()
        },
    }
    with_counts = session_clicks.withColumns(
        {**count_exprs, "click_no": row_number().over(window)}
    )
    return with_counts.filter("click_no = n_clicks").select(*_INSTANT, *count_exprs)


def _running_counts_by_range(
    session_clicks: DataFrame, rule: SessionConfig
) -> DataFrame:
    """Compute running counts per timestamp with range-partitioned sums, for sessions of any length.

    Each URL or action is counted at its first occurrence, so distinct counts become cumulative sums like the rest.
    """
    action = F.col("navigation_level")
    indicators = (
        action.eqNullSafe(value).cast("int").alias(name)
        for name, value in rule.counted_actions.items()
    )
    deltas = session_clicks.select(*_INSTANT, lit(1).alias("n_clicks"), *indicators)
    for name, column in _DISTINCT_COUNTS.items():
        grouped = session_clicks.dropna(subset=column).groupBy(*_SESSION_FACTS, column)
        first_seen = grouped.agg(F.min("click_ts").alias("click_ts"))
        deltas = deltas.unionByName(
            first_seen.select(*_INSTANT, lit(1).alias(name)), allowMissingColumns=True
        )
    counts = deltas.groupBy(*_INSTANT).agg(
        *(count_if(F.col(name) == 1).alias(name) for name in rule.count_columns)
    )
    cumulative = accumulate(counts, SESSION_KEY, ["click_ts"], sums=rule.count_columns)
    running_counts = (
        (F.col(name) + F.col(f"{name}_before")).alias(name)
        for name in rule.count_columns
    )
    return cumulative.select(*_INSTANT, *running_counts)


def _range_boundary_state(
    partitioned_clicks: DataFrame, rule: SessionConfig
) -> DataFrame:
    """Return the last click and session index a profile carries over from earlier ranges; at most one row per range."""
    range_summaries = (
        assign_session_indices(
            click_spans(partitioned_clicks, rule, apart_by=[RANGE_COLUMN]), rule
        )
        .groupBy("profile_name", RANGE_COLUMN)
        .agg(
            F.max("last_click").alias("last_click"),
            F.max("session_idx").alias("session_idx"),
        )
    )
    preceding_window = preceding_rows_window(["profile_name"], [RANGE_COLUMN])
    boundary_state = range_summaries.select(
        RANGE_COLUMN,
        "profile_name",
        F.max("last_click").over(preceding_window).alias("carried_click"),
        F.max("session_idx").over(preceding_window).alias("carried_idx"),
    )
    return boundary_state.filter(isnotnull("carried_idx"))
