"""DuckDB reference queries for the peaks of closed windows."""

from viewrank.plans.inputs_sql import IS_CLOSED, rank_sql, windows

PEAK_TOP_PAGES = f"""{windows()},
peaks AS (
    SELECT gender, pageid, max(distinctusers) AS distinctusers, max(views) AS views,
           greatest(max(viewtime), 0) AS viewtime
    FROM totals WHERE window_start + INTERVAL 24 HOUR <= (SELECT max(ts) FROM known) GROUP BY ALL
)
SELECT *, {rank_sql("gender")} AS rank FROM peaks QUALIFY rank <= 10"""

PEAK_CHANGELOG = f"""{windows()},
running AS (
    SELECT window_start, gender, pageid,
           greatest(max(viewtime) OVER so_far, 0) AS viewtime, max(distinctusers) OVER so_far AS distinctusers
    FROM totals WHERE {IS_CLOSED}
    WINDOW so_far AS (PARTITION BY gender, pageid ORDER BY window_start)
)
SELECT * FROM running
WINDOW page AS (PARTITION BY gender, pageid ORDER BY window_start)
QUALIFY viewtime > lag(viewtime, 1, 0) OVER page OR distinctusers > lag(distinctusers, 1, 0) OVER page"""
