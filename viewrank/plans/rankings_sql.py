"""DuckDB SQL queries for the page rankings."""

from viewrank.plans.inputs_sql import INPUT_CTES, ENRICHED_VIEWS_CTES, rank_sql, windows

_RANKING_COLUMNS = (
    "window_start, window_end, gender, pageid, distinctusers, viewtime, rank"
)
_MEASURES = "count(DISTINCT userid) AS distinctusers, sum(viewtime)::BIGINT AS viewtime"

TOP_PAGES = f"{windows()} SELECT {_RANKING_COLUMNS} FROM ranking"

DAY_WINDOW_TOP_PAGES = (
    f"{windows(86_400, 14_400)} SELECT {_RANKING_COLUMNS} FROM ranking"
)

WINDOW_TOTALS = f"{windows()} SELECT * FROM totals"

WINDOWED_VIEWS = f"""{windows()}
SELECT window_start, window_end, gender, log_partition, log_offset, ts, userid, pageid, viewtime FROM windowed"""

TUMBLING_TOTALS = f"{windows(3_600, 3_600)} SELECT * FROM totals"

LATEST_WINDOW_TOP = f"""{windows()}
SELECT {_RANKING_COLUMNS} FROM ranking QUALIFY window_start = max(window_start) OVER (PARTITION BY gender)"""

OVERALL_TOP_PAGES = f"""{INPUT_CTES},
totals AS (
    SELECT u.profile.gender AS gender, pageid, {_MEASURES}
    FROM pageviews v JOIN last_records u ON u.msg_key = v.userid
    WHERE pageid IS NOT NULL AND viewtime IS NOT NULL AND u.profile.gender IS NOT NULL
    GROUP BY ALL
)
SELECT *, {rank_sql("gender")} AS rank FROM totals QUALIFY rank <= 10"""

OVERALL_TOP_LISTS = f"""
SELECT gender, list(struct_pack(pageid, distinctusers, viewtime) ORDER BY rank) AS pages
FROM ({OVERALL_TOP_PAGES}) GROUP BY gender"""

REGION_TOP_PAGES = f"""{ENRICHED_VIEWS_CTES},
totals AS (
    SELECT date_trunc('hour', ts) AS hour_start, regionid, gender, pageid, {_MEASURES} FROM known GROUP BY ALL
)
SELECT *, {rank_sql("hour_start, regionid, gender")} AS rank FROM totals QUALIFY rank <= 10"""

COHORT_TOP_PAGES = f"""{INPUT_CTES},
aged AS (
    SELECT v.*, epoch_us(v.ts) - 1000 * u.profile.registertime::HUGEINT AS age_micros
    FROM valid v JOIN last_records u ON u.msg_key = v.userid
    WHERE u.profile IS NOT NULL
),
totals AS (
    SELECT ts::DATE AS day,
           CASE WHEN age_micros IS NULL THEN 'unknown'
                WHEN age_micros < 86400000000 THEN 'new'
                WHEN age_micros < 30 * 86400000000 THEN 'recent'
                ELSE 'established' END AS cohort,
           pageid, {_MEASURES}
    FROM aged GROUP BY ALL
)
SELECT *, {rank_sql("day, cohort")} AS rank FROM totals QUALIFY rank <= 10"""

TOP_PAGES_BY_REACH = f"""{ENRICHED_VIEWS_CTES},
totals AS (SELECT ts::DATE AS day, gender, pageid, {_MEASURES} FROM known GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY day, gender ORDER BY distinctusers DESC) AS rank,
          rank() OVER (PARTITION BY day, gender ORDER BY viewtime DESC) AS viewtime_rank
FROM totals QUALIFY rank <= 10"""

TOP_PAGES_WITHOUT_HIGH_VOLUME_USERS = f"""{windows()},
calm AS (SELECT * FROM windowed QUALIFY count(*) OVER (PARTITION BY window_start, userid) <= 20),
calm_totals AS (SELECT window_start, gender, pageid, {_MEASURES} FROM calm GROUP BY ALL)
SELECT *, {rank_sql("window_start, gender")} AS rank FROM calm_totals QUALIFY rank <= 10"""
