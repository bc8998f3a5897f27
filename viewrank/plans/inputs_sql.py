"""Common table expressions (CTEs) shared by the DuckDB SQL queries.

Each CTE constant starts a ``WITH`` clause or extends an earlier one.
"""

INPUT_CTES = """
WITH valid AS (
    SELECT * FROM pageviews
    WHERE ts IS NOT NULL AND userid IS NOT NULL AND pageid IS NOT NULL AND viewtime IS NOT NULL
),
last_records AS (
    SELECT * FROM user_changes WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_offset DESC, log_partition DESC) = 1
)"""

ENRICHED_VIEWS_CTES = f"""{INPUT_CTES},
known AS (
    SELECT v.*, u.profile.gender AS gender, u.profile.regionid AS regionid, u.profile.userid AS profile_userid
    FROM valid v JOIN last_records u ON u.msg_key = v.userid
    WHERE u.profile.gender IS NOT NULL
)"""

ENRICHED_VIEWS_AS_OF_CTES = f"""{INPUT_CTES},
records_on_arrival AS (
    SELECT v.userid, v.arrived_at, u.log_offset AS user_offset,
           u.profile.gender AS gender, u.profile.regionid AS regionid
    FROM valid v JOIN user_changes u ON u.msg_key = v.userid AND u.arrived_at <= v.arrived_at
    QUALIFY row_number() OVER (PARTITION BY v.userid, v.arrived_at ORDER BY u.log_offset DESC, u.log_partition DESC) = 1
),
known AS (
    SELECT * FROM valid JOIN records_on_arrival USING (userid, arrived_at) WHERE gender IS NOT NULL
)"""


def rank_sql(
    partition_by: str, score: str = "viewtime", tiebreaker: str = "pageid"
) -> str:
    """Build a SQL expression that ranks the rows in each partition by descending ``score``."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {score} DESC, {tiebreaker})"


def windows(size: int = 60, advance: int = 10, views: str = ENRICHED_VIEWS_CTES) -> str:
    """Add ``windowed``, ``totals`` and ``ranking`` CTEs to ``views``. ``size`` and ``advance`` are in seconds."""
    return f"""{views},
windowed AS (
    SELECT *, window_start + to_seconds({size}) AS window_end
    FROM (
        SELECT *, time_bucket(to_seconds({advance}), ts, TIMESTAMP '1970-01-01')
                  - to_seconds(unnest(range(0, {size}, {advance}))) AS window_start
        FROM known
    )
    WHERE ts < window_end
),
totals AS (
    SELECT window_start, window_end, gender, pageid,
           count(DISTINCT userid) AS distinctusers, count(*) AS views, sum(viewtime)::BIGINT AS viewtime
    FROM windowed GROUP BY ALL
),
ranking AS (
    SELECT *, {rank_sql("window_start, gender")} AS rank FROM totals QUALIFY rank <= 10
)"""


IS_CLOSED = "window_end + INTERVAL 60 SECOND <= (SELECT max(ts) FROM known)"
