"""DuckDB SQL queries for page transitions."""

from viewrank.plans.inputs_sql import INPUT_CTES, rank_sql

TRANSITION_PROBABILITIES = f"""{INPUT_CTES},
steps AS (
    SELECT pageid, ts, lead(pageid) OVER path AS next_pageid, lead(ts) OVER path AS next_ts
    FROM valid WINDOW path AS (PARTITION BY userid ORDER BY ts, log_offset, log_partition)
),
counted AS (
    SELECT pageid, next_pageid, count(*) AS moves
    FROM steps WHERE pageid != next_pageid AND next_ts <= ts + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY pageid) AS share FROM counted"""

TOP_NEXT_PAGES = f"""
SELECT *, {rank_sql("pageid", "moves", "next_pageid")} AS rank FROM ({TRANSITION_PROBABILITIES}) QUALIFY rank <= 10"""
