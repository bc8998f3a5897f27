"""DuckDB reference queries for the leaderboards and leader change alerts."""

from viewrank.plans.inputs_sql import ENRICHED_VIEWS_CTES, rank_sql
from viewrank.streaming.rankings_sql import CLOSED_TOP_PAGES

LATEST_TOP_PAGES = f"""
SELECT * FROM ({CLOSED_TOP_PAGES}) QUALIFY window_start = max(window_start) OVER (PARTITION BY gender)"""

LEADER_CHANGES = f"""
SELECT window_start, gender, pageid, viewtime,
       lag(pageid) OVER (PARTITION BY gender ORDER BY window_start) AS previous_pageid
FROM ({CLOSED_TOP_PAGES}) WHERE rank = 1 QUALIFY pageid IS DISTINCT FROM previous_pageid"""

DECAYED_TOP_PAGES = f"""{ENRICHED_VIEWS_CTES},
aged AS (SELECT *, (epoch_us(max(ts) OVER ()) - epoch_us(ts)) / 3600e6 AS hours FROM known WHERE viewtime > 0),
scores AS (SELECT gender, pageid, sum(viewtime * pow(0.5, hours / 6)) AS score FROM aged GROUP BY ALL)
SELECT *, {rank_sql("gender", "score")} AS rank FROM scores QUALIFY rank <= 10"""
