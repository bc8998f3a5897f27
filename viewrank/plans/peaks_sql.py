"""DuckDB SQL queries for the all-time peaks."""

from viewrank.plans.inputs_sql import rank_sql, windows

PAGE_PEAKS = f"""{windows()}
SELECT gender, pageid,
       greatest(max(t.viewtime), 0) AS viewtime,
       first(window_start ORDER BY t.viewtime DESC, window_start) AS viewtime_window,
       max(t.distinctusers) AS distinctusers,
       first(window_start ORDER BY t.distinctusers DESC, window_start) AS users_window
FROM totals t GROUP BY gender, pageid"""

TOP_PEAKS = f"""
SELECT gender, pageid, distinctusers, viewtime, {rank_sql("gender")} AS rank
FROM ({PAGE_PEAKS}) QUALIFY rank <= 10"""
