"""DuckDB SQL queries for the topic data quality audits."""

from viewrank.plans.inputs_sql import INPUT_CTES, windows

_STREAM_TIME = "max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset)"

LOG_GAP_AUDIT = """
WITH deliveries AS (
    SELECT 'pageviews' AS source_table, log_partition, log_offset FROM pageviews
    UNION ALL SELECT 'user_changes', log_partition, log_offset FROM user_changes
),
records AS (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL),
spaced AS (
    SELECT *, coalesce(log_offset - lag(log_offset) OVER in_order - 1, 0) AS gap
    FROM records WINDOW in_order AS (PARTITION BY source_table, log_partition ORDER BY log_offset)
)
SELECT source_table, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap
FROM spaced GROUP BY source_table, log_partition"""

FRAME_SCHEMA_USAGE = """
WITH framed AS (
    SELECT 'pageviews' AS topic, payload, arrived_at FROM pageview_frames
    UNION ALL SELECT 'users', payload, arrived_at FROM user_frames
),
usage AS (
    SELECT topic, ('0x' || hex(payload)[3:10])::BIGINT AS schema_id, count(*) AS frames,
           sum(octet_length(payload))::BIGINT AS payload_bytes, max(arrived_at) AS last_arrived
    FROM framed WHERE octet_length(payload) >= 5 AND starts_with(hex(payload), '00') GROUP BY ALL
)
SELECT topic, schema_id, subject, schema_version, coalesce(subject = topic || '-value', false) AS expected,
       frames, payload_bytes, last_arrived
FROM usage LEFT JOIN registry_schemas USING (schema_id)"""

HIGH_VOLUME_USERS = f"""{windows(views=f"{INPUT_CTES}, known AS (SELECT *, NULL AS gender FROM valid)")},
floods AS (SELECT userid, window_start, count(*) AS views FROM windowed GROUP BY ALL HAVING views > 20)
SELECT userid, count(*) AS windows, max(views) AS peak_views,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM floods GROUP BY userid"""

GRACE_LOSS_PROFILE = f"""{INPUT_CTES},
graces AS (SELECT unnest([0, 10, 60, 600, 3600, 86340])::BIGINT AS grace_seconds),
timed AS (SELECT viewtime, time_bucket(INTERVAL 10 SECOND, ts) AS last_start, {_STREAM_TIME} AS clock FROM valid),
missed AS (
    SELECT grace_seconds, viewtime,
           len([1 FOR reach IN range(10, 70, 10) IF last_start + to_seconds(reach + grace_seconds) <= clock]) AS windows
    FROM graces LEFT JOIN timed ON true
)
SELECT grace_seconds, count(viewtime) AS views, count(*) FILTER (windows BETWEEN 1 AND 5) AS partly_lost,
       count(*) FILTER (windows = 6) AS fully_lost,
       coalesce(sum(viewtime) FILTER (windows = 6), 0)::BIGINT AS lost_viewtime
FROM missed GROUP BY grace_seconds"""

WINDOW_TOTALS_WITH_GRACE = f"""{windows()},
judged AS (SELECT *, window_end + INTERVAL 60 SECOND <= {_STREAM_TIME} AS late FROM windowed)
SELECT window_start, gender, pageid, count(*) FILTER (NOT late) AS views,
       coalesce(sum(viewtime) FILTER (NOT late), 0)::BIGINT AS viewtime,
       count(DISTINCT userid) FILTER (NOT late) AS distinctusers, count(*) FILTER (late) AS late_views
FROM judged GROUP BY window_start, gender, pageid"""
