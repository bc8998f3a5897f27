"""DuckDB SQL queries for the table maintenance job reports."""

from viewrank.plans.inputs_sql import INPUT_CTES, IS_CLOSED, rank_sql, windows

TOP_PAGES_BACKFILL = f"""{windows()}
SELECT window_start, window_end, gender, pageid, distinctusers, viewtime, rank, views FROM ranking"""

LATE_RANKING_CORRECTIONS = f"""{windows()},
in_time AS (
    SELECT window_start, gender, pageid, count(DISTINCT userid) AS distinctusers, sum(viewtime) AS viewtime
    FROM windowed WHERE arrived_at < window_end + INTERVAL 60 SECOND GROUP BY ALL
),
published AS (SELECT *, {rank_sql("window_start, gender")} AS rank FROM in_time QUALIFY rank <= 10)
SELECT window_start, gender, pageid,
       CASE WHEN p.rank IS NULL THEN 'insert' WHEN r.rank IS NULL THEN 'delete' ELSE 'update' END AS action,
       r.rank, r.viewtime, r.distinctusers
FROM published p FULL JOIN ranking r USING (window_start, gender, pageid)
WHERE p.rank IS DISTINCT FROM r.rank OR p.viewtime != r.viewtime OR p.distinctusers != r.distinctusers"""

VIEW_VALIDATION = """
WITH checked AS (
    SELECT arrived_at, concat_ws(',',
        if(ts IS NULL, 'ts', NULL), if(userid IS NULL, 'userid', NULL),
        if(pageid IS NULL, 'pageid', NULL), if(viewtime IS NULL, 'viewtime', NULL)) AS missing
    FROM pageviews
)
SELECT arrived_at::DATE AS arrival_day, if(missing = '', 'ok', missing) AS verdict, count(*) AS records
FROM checked GROUP BY ALL"""

DELETED_USER_ERASURE = f"""{INPUT_CTES},
deleted AS (SELECT msg_key AS id FROM last_records WHERE profile IS NULL),
flagged AS (
    SELECT arrived_at, coalesce(userid IN (FROM deleted) OR msg_key IN (FROM deleted), false) AS erased FROM pageviews
)
SELECT arrived_at::DATE AS arrival_day,
       count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS kept_rows
FROM flagged GROUP BY ALL"""

VIEW_RECONCILIATION = f"""{windows()},
counted AS (SELECT *, {IS_CLOSED} AS is_closed FROM windowed WHERE arrived_at < window_end + INTERVAL 60 SECOND),
listed AS (
    SELECT window_start, gender, pageid, true AS is_listed FROM counted WHERE is_closed
    GROUP BY window_start, gender, pageid QUALIFY {rank_sql("window_start, gender", "sum(viewtime)")} <= 10
),
outcomes AS (
    SELECT log_partition, log_offset,
           CASE WHEN bool_or(is_listed) THEN 'published' WHEN bool_and(is_closed) THEN 'unranked' ELSE 'pending' END
               AS outcome
    FROM counted LEFT JOIN listed USING (window_start, gender, pageid) GROUP BY ALL
)
SELECT date_trunc('hour', v.arrived_at) AS arrival_hour,
       CASE WHEN v.ts IS NULL OR userid IS NULL OR pageid IS NULL OR viewtime IS NULL THEN 'invalid'
            WHEN u.profile.gender IS NULL THEN 'no_user' ELSE coalesce(outcome, 'late') END AS fate,
       count(*) AS records, coalesce(sum(viewtime), 0)::BIGINT AS viewtime
FROM pageviews v LEFT JOIN outcomes USING (log_partition, log_offset) LEFT JOIN last_records u ON u.msg_key = userid
GROUP BY ALL"""
