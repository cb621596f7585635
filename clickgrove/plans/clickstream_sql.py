"""DuckDB reference queries for the clickstream jobs, using a simple window partitioned by profile."""

from clickgrove.operators.sessions import COUNTED_ACTIONS
from clickgrove.sources.tables import CLICK_COLUMNS

_PARSED_CLICKS = r"""
    SELECT export_no, nullif(profile_name, '') AS profile_name, nullif(source, '') AS source,
           nullif(navigation_level, '') AS navigation_level, nullif(webpage_url, '') AS webpage_url,
           try_cast(part.day || ' ' || part.clock || part.fraction[:7]
                    || if(part.zone IN ('', 'Z'), '+00:00', part.zone) AS TIMESTAMPTZ) AS click_ts
    FROM (
        SELECT *, regexp_extract(
            click_utc_ts,
            '^ *(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)((?:\.\d+)?)(Z|[+-]\d\d:\d\d|) *$',
            ['day', 'clock', 'fraction', 'zone']) AS part
        FROM clickstream
    )
"""

CLICKSTREAM_CLEAN = (
    f"SELECT * EXCLUDE (export_no) FROM ({_PARSED_CLICKS}) WHERE click_ts IS NOT NULL"
)

CLICKSTREAM_LOAD_AUDIT = f"""
    SELECT export_no, count(*) AS n_rows, count(*) - count(click_ts) AS n_invalid_time, count(click_ts) AS n_kept,
           count(DISTINCT profile_name) FILTER (click_ts IS NOT NULL) AS n_profiles,
           min(click_ts) AS first_click, max(click_ts) AS last_click
    FROM ({_PARSED_CLICKS})
    GROUP BY export_no
"""

CLICKSTREAM_COLUMN_FILL = " UNION ALL ".join(f"""
    SELECT export_no, '{name}' AS column_name, count(*) - count({name}) AS n_null,
           count(*) FILTER ({name} = '') AS n_empty, count(nullif({name}, '')) AS n_filled,
           n_filled / count(*) AS filled_share
    FROM clickstream
    GROUP BY export_no
    """ for name in CLICK_COLUMNS)

DISTINCT_CLICKS = "SELECT DISTINCT * EXCLUDE (export_no) FROM clickstream"

# DuckDB's upper() maps characters one-to-one, so first expand those with a multi-character uppercase form.
PROFILE_ACTIVITY_SUMMARY = f"""
    SELECT profile_name, upper(replace(replace(profile_name, 'ß', 'ss'), 'ﬁ', 'fi')) AS profile_upper,
           count(*) AS n_clicks, count(DISTINCT navigation_level) AS n_distinct_actions,
           count(DISTINCT webpage_url) AS n_distinct_urls, min(click_ts) AS first_click, max(click_ts) AS last_click
    FROM ({CLICKSTREAM_CLEAN})
    GROUP BY profile_name
"""


def _sessionize_sql(gap_minutes: int) -> str:
    return f"""
        WITH gaps AS (
            SELECT *,
                   lag(click_ts) OVER (
                       PARTITION BY profile_name ORDER BY click_ts, navigation_level NULLS LAST) AS prev_ts,
                   (floor(epoch(click_ts)) - floor(epoch(prev_ts))) / 60 AS gap_minutes
            FROM ({CLICKSTREAM_CLEAN})
        ), numbered AS (
            SELECT *,
                   count(*) FILTER (prev_ts IS NULL OR gap_minutes > {gap_minutes}) OVER (
                       PARTITION BY profile_name ORDER BY click_ts) AS session_idx
            FROM gaps
        )
        SELECT *, concat_ws('_', profile_name, session_idx) AS session_id,
               min(click_ts) FILTER (navigation_level = 'playback') OVER (
                   PARTITION BY profile_name, session_idx) AS first_playback_ts
        FROM numbered
    """


def _session_targets_sql(gap_minutes: int) -> str:
    return f"""
        SELECT session_id, profile_name, min(click_ts) AS session_start, first_playback_ts,
               (first_playback_ts IS NOT NULL)::INT AS had_playback, count(*) AS n_clicks_total,
               count(*) FILTER (first_playback_ts IS NULL OR click_ts < first_playback_ts) AS n_clicks_before
        FROM ({_sessionize_sql(gap_minutes)})
        GROUP BY session_id, profile_name, first_playback_ts
    """


SESSIONIZE_CLICKS = f"""
    SELECT profile_name, navigation_level, click_ts, prev_ts, gap_minutes, session_idx, session_id
    FROM ({_sessionize_sql(30)})
"""

SESSION_TARGETS = _session_targets_sql(30)

SESSION_GAP_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_minutes, count(*) AS n_sessions, count(first_playback_ts) AS n_with_playback,
           count(*) FILTER (n_clicks_before > 0) AS n_usable
    FROM ({_session_targets_sql(gap)})
    """ for gap in (5, 15, 30, 60, 120))

CLICKSTREAM_SESSION_FEATURES = f"""
    SELECT session_id, profile_name, count(*) AS n_clicks,
           count(DISTINCT navigation_level) AS n_distinct_actions, count(DISTINCT webpage_url) AS n_distinct_urls,
           count(*) FILTER (navigation_level = 'search') AS n_search,
           count(*) FILTER (navigation_level = 'movieDetails') AS n_moviedetails,
           count(*) FILTER (navigation_level = 'browseTitles') AS n_browsetitles,
           count(*) FILTER (navigation_level = 'browseTitlesGallery') AS n_browsegallery,
           count(*) FILTER (navigation_level = 'postPlay') AS n_postplay,
           count(*) FILTER (navigation_level = 'profilesGate') AS n_profilesgate,
           min(click_ts) AS session_start, max(click_ts) AS session_end,
           first(source ORDER BY click_ts, source NULLS LAST) AS source,
           (floor(epoch(session_end)) - floor(epoch(session_start)))::BIGINT AS session_duration_sec,
           hour(session_start AT TIME ZONE 'UTC')::INT AS hour_of_day,
           (dayofweek(session_start AT TIME ZONE 'UTC') + 1)::INT AS day_of_week,
           (first_playback_ts IS NOT NULL)::INT AS had_playback
    FROM ({_sessionize_sql(30)})
    WHERE first_playback_ts IS NULL OR click_ts < first_playback_ts
    GROUP BY session_id, profile_name, first_playback_ts
"""

SESSION_FEATURES_INCREMENTAL = CLICKSTREAM_SESSION_FEATURES

SESSION_TEMPORAL_SPLIT = f"""
    SELECT session_id, session_start, had_playback,
           row_number() OVER (ORDER BY session_start, session_id) AS row_no,
           if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS split_name
    FROM ({CLICKSTREAM_SESSION_FEATURES})
"""

SESSION_CLASS_BALANCE = f"""
    SELECT side AS split_name, had_playback, count(*) AS n_sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY side) AS class_share
    FROM (SELECT unnest([split_name, 'all']) AS side, had_playback FROM ({SESSION_TEMPORAL_SPLIT}))
    GROUP BY side, had_playback
"""

_RUNNING_ACTION_COUNTS = ", ".join(
    f"count(*) FILTER (navigation_level = '{action}') OVER so_far AS {name}"
    for name, action in COUNTED_ACTIONS.items()
)

RUNNING_SESSION_FEATURES = f"""
    SELECT DISTINCT session_id, click_ts, count(*) OVER so_far AS n_clicks,
           count(DISTINCT navigation_level) OVER so_far AS n_distinct_actions,
           count(DISTINCT webpage_url) OVER so_far AS n_distinct_urls, {_RUNNING_ACTION_COUNTS},
           (floor(epoch(click_ts)) - floor(epoch(session_start)))::BIGINT AS session_duration_sec,
           whole.source, hour_of_day, day_of_week, had_playback
    FROM ({_sessionize_sql(30)}) JOIN ({CLICKSTREAM_SESSION_FEATURES}) whole USING (session_id)
    WHERE click_ts <= session_end
    WINDOW so_far AS (PARTITION BY session_id ORDER BY click_ts)
"""
