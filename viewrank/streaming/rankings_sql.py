"""DuckDB SQL equivalents of the main ranking job and its variants."""

from viewrank.plans.inputs_sql import (
    INPUT_CTES,
    IS_CLOSED,
    ENRICHED_VIEWS_AS_OF_CTES,
    rank_sql,
    windows,
)

CLOSED_TOP_PAGES = f"""{windows()}
SELECT window_start, window_end, gender, pageid, distinctusers, viewtime, rank FROM ranking WHERE {IS_CLOSED}"""

CLOSED_TOP_PAGES_AS_OF = f"""{windows(views=ENRICHED_VIEWS_AS_OF_CTES)}
SELECT window_start, gender, pageid, distinctusers, viewtime, rank FROM ranking WHERE {IS_CLOSED}"""

MINUTE_MESSAGES = f"""{windows(60, 60)}
SELECT window_end, gender, list(struct_pack(pageid, distinctusers, viewtime) ORDER BY rank) AS pages
FROM ranking WHERE {IS_CLOSED} GROUP BY window_end, gender"""

_KNOWN_VIEWS_BY_DAY = f"""{INPUT_CTES},
dated AS (SELECT *, arrived_at::DATE AS day FROM valid),
daily_users AS (
    SELECT userid, day, u.profile.gender AS gender
    FROM (SELECT DISTINCT userid, day FROM dated) JOIN user_changes u ON msg_key = userid AND arrived_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY userid, day ORDER BY log_offset DESC, log_partition DESC) = 1
),
known AS (SELECT * FROM dated JOIN daily_users USING (userid, day) WHERE gender IS NOT NULL)"""

TOP_PAGES_ACROSS_RESTARTS = f"""{windows(views=_KNOWN_VIEWS_BY_DAY)},
runs AS (SELECT day, max(ts) AS newest FROM known GROUP BY day),
closings AS (
    SELECT window_end, min(day) AS closed_on
    FROM (SELECT DISTINCT window_end FROM windowed) JOIN runs ON window_end + INTERVAL 60 SECOND <= newest
    GROUP BY window_end
),
accepted AS (
    SELECT window_start, gender, pageid,
           count(DISTINCT userid) AS distinctusers, sum(viewtime)::BIGINT AS viewtime, closed_on
    FROM windowed JOIN closings USING (window_end) WHERE day <= closed_on GROUP BY ALL
)
SELECT * EXCLUDE (closed_on), {rank_sql("window_start, gender")} AS rank, closed_on FROM accepted QUALIFY rank <= 10"""
