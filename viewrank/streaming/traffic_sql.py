"""DuckDB SQL equivalents of the streaming traffic metrics."""

from viewrank.plans.inputs_sql import INPUT_CTES, ENRICHED_VIEWS_CTES

HOURLY_TOTALS = f"""{ENRICHED_VIEWS_CTES}
SELECT date_trunc('hour', ts) AS hour_start, gender, pageid,
       count(*) AS views, sum(viewtime)::BIGINT AS viewtime, count(DISTINCT userid) AS distinctusers
FROM known GROUP BY ALL"""

JOIN_COVERAGE = f"""{INPUT_CTES},
joined AS (
    SELECT date_trunc('minute', v.ts) AS window_start, userid, viewtime, u.profile.gender IS NULL AS discarded
    FROM valid v LEFT JOIN last_records u ON u.msg_key = v.userid
)
SELECT window_start, count(*) FILTER (NOT discarded) AS matched_views, count(*) FILTER (discarded) AS discarded_views,
       coalesce(sum(viewtime) FILTER (discarded), 0)::BIGINT AS discarded_viewtime,
       count(DISTINCT userid) FILTER (discarded) AS discarded_users
FROM joined WHERE window_start + INTERVAL 120 SECOND <= (SELECT max(ts) FROM valid) GROUP BY window_start"""

ENDED_SESSIONS = f"""{ENRICHED_VIEWS_CTES},
marked AS (SELECT *, ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE AS opens FROM known),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM marked)
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, gender,
       count(*) AS views, count(DISTINCT pageid) AS pages, sum(viewtime)::BIGINT AS viewtime
FROM numbered GROUP BY userid, gender, visit
HAVING last_ts + INTERVAL 31 MINUTE <= (SELECT max(ts) FROM known)"""
