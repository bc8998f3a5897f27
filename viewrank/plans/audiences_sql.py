"""DuckDB SQL queries for the exact audience reports."""

from viewrank.plans.inputs_sql import ENRICHED_VIEWS_CTES, rank_sql

AUDIENCE_ROLLUP = f"""{ENRICHED_VIEWS_CTES}
SELECT grouping(day, gender, regionid)::INTEGER AS level, day, gender, regionid, count(*) AS views,
       sum(viewtime)::BIGINT AS viewtime, count(DISTINCT userid) AS distinctusers, count(DISTINCT pageid) AS pages
FROM (SELECT *, ts::DATE AS day FROM known)
GROUP BY CUBE (day, gender, regionid) HAVING count(*) > 0"""

PAGE_GENDER_AFFINITY = f"""{ENRICHED_VIEWS_CTES},
cells AS (SELECT pageid, gender, count(DISTINCT userid) AS distinctusers FROM known GROUP BY ALL),
by_page AS (SELECT pageid, count(DISTINCT userid) AS page_users FROM known GROUP BY ALL),
by_gender AS (SELECT gender, count(DISTINCT userid) AS gender_users FROM known GROUP BY ALL)
SELECT pageid, gender, distinctusers, page_users,
       (distinctusers / page_users) / (gender_users / (SELECT count(DISTINCT userid) FROM known)) AS affinity
FROM cells JOIN by_page USING (pageid) JOIN by_gender USING (gender)"""

TOP_PAGE_AUDIENCE_OVERLAP = f"""{ENRICHED_VIEWS_CTES},
audiences AS (SELECT gender, pageid, sum(viewtime) AS viewtime, list(DISTINCT userid) AS users FROM known GROUP BY ALL),
listed AS (SELECT * FROM audiences QUALIFY {rank_sql("gender")} <= 10)
SELECT a.gender, a.pageid AS page_a, b.pageid AS page_b, len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS shared_users
FROM listed a JOIN listed b ON a.gender = b.gender AND a.pageid < b.pageid"""

CONCURRENT_VIEWERS = f"""{ENRICHED_VIEWS_CTES},
watching AS (
    SELECT gender, userid, ts, epoch_us(ts) + viewtime::HUGEINT * 1000 AS end_micros FROM known WHERE viewtime > 0
),
instants AS (SELECT gender, ts AS instant FROM watching UNION SELECT gender, date_trunc('minute', ts) FROM watching),
audiences AS (
    SELECT date_trunc('minute', instant) AS minute_start, gender, instant, count(DISTINCT userid) AS users
    FROM instants JOIN watching USING (gender) WHERE ts <= instant AND epoch_us(instant) < end_micros GROUP BY ALL
)
SELECT minute_start, gender, users AS peak_users, instant AS peak_at FROM audiences
QUALIFY row_number() OVER (PARTITION BY minute_start, gender ORDER BY users DESC, instant) = 1"""

VIEWER_RETENTION = f"""{ENRICHED_VIEWS_CTES},
viewers AS (SELECT userid, gender, min(ts::DATE) AS first_day, list(DISTINCT ts::DATE) AS days FROM known GROUP BY ALL)
SELECT first_day, gender, (day - first_day)::BIGINT AS days_since, count(*) AS cohort_users,
       count(*) FILTER (list_contains(days, day)) AS active_users, active_users / cohort_users AS retention
FROM viewers JOIN (SELECT DISTINCT ts::DATE AS day FROM known) ON day >= first_day
GROUP BY first_day, gender, day"""
