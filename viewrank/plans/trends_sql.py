"""DuckDB SQL queries for the ranking trend reports."""

from viewrank.plans.inputs_sql import rank_sql, windows

RANK_MOVEMENTS = f"""{windows(60, 60)},
earlier AS (SELECT window_end AS window_start, gender, pageid, rank AS previous_rank FROM ranking)
SELECT window_start, gender, pageid, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM ranking FULL JOIN earlier USING (window_start, gender, pageid)"""

TRENDING_PAGES = f"""{windows(60, 60)},
compared AS (
    SELECT window_start, gender, pageid, viewtime, coalesce(sum(viewtime) OVER earlier, 0)::BIGINT AS earlier_viewtime
    FROM totals
    WINDOW earlier AS (
        PARTITION BY gender, pageid ORDER BY window_start
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
),
gains AS (SELECT *, 10 * viewtime::HUGEINT - earlier_viewtime AS gain FROM compared)
SELECT * EXCLUDE (gain), {rank_sql("window_start, gender", "gain")} AS rank
FROM gains WHERE gain > 0 QUALIFY rank <= 10"""

TOP_TEN_STREAKS = f"""{windows()},
marked AS (
    SELECT *, lag(window_start) OVER page IS DISTINCT FROM window_start - INTERVAL 10 SECOND AS opens
    FROM ranking WINDOW page AS (PARTITION BY gender, pageid ORDER BY window_start)
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY gender, pageid ORDER BY window_start) AS streak FROM marked)
SELECT gender, pageid, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS windows, min(rank) AS best_rank
FROM numbered GROUP BY gender, pageid, streak"""

TOP_TEN_SHARE = f"""{windows()},
parts AS (
    SELECT window_start, gender, count(DISTINCT pageid) AS pages, count(DISTINCT userid) AS distinctusers,
           sum(v.viewtime)::BIGINT AS viewtime,
           count(DISTINCT userid) FILTER (rank IS NOT NULL) AS top_users,
           (sum(v.viewtime) FILTER (rank IS NOT NULL))::BIGINT AS top_viewtime
    FROM windowed v LEFT JOIN ranking USING (window_start, gender, pageid)
    GROUP BY window_start, gender
)
SELECT *, CASE WHEN viewtime > 0 THEN top_viewtime / viewtime END AS share FROM parts"""

GENDER_LIST_OVERLAP = f"""{windows(3_600, 3_600)},
lists AS (SELECT window_start AS hour_start, gender, list(pageid) AS pages FROM ranking GROUP BY ALL)
SELECT a.hour_start, a.gender AS gender_a, b.gender AS gender_b,
       len(list_intersect(a.pages, b.pages)) AS shared_pages,
       shared_pages / (len(a.pages) + len(b.pages) - shared_pages) AS overlap
FROM lists a JOIN lists b ON a.hour_start = b.hour_start AND a.gender < b.gender"""
