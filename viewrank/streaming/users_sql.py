"""DuckDB SQL equivalents of the streaming jobs that consume the user changelog."""

from viewrank.plans.inputs_sql import INPUT_CTES

USER_TABLE = f"""{INPUT_CTES}
SELECT msg_key, profile.userid, profile.gender, profile.regionid, profile.registertime, log_offset
FROM last_records WHERE profile IS NOT NULL"""

EARLY_ARRIVING_VIEWS = f"""{INPUT_CTES},
first_records AS (
    SELECT msg_key AS userid, profile.gender, arrived_at AS user_arrived_at FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY arrived_at, log_offset, log_partition) = 1
)
SELECT DISTINCT log_partition, log_offset, ts, userid, pageid, viewtime, gender, user_arrived_at
FROM valid JOIN first_records USING (userid)
WHERE gender IS NOT NULL AND user_arrived_at > arrived_at AND user_arrived_at <= arrived_at + INTERVAL 10 MINUTE"""

DAILY_USER_ACTIVITY = f"""{INPUT_CTES},
days AS (SELECT arrived_at::DATE AS day FROM pageviews UNION SELECT arrived_at::DATE FROM user_changes),
states AS (
    SELECT day, msg_key AS userid,
           max((log_offset, log_partition, profile.gender))[3] AS now,
           (max((log_offset, log_partition, profile.gender)) FILTER (arrived_at::DATE < day))[3] AS earlier
    FROM days JOIN user_changes ON arrived_at::DATE <= day WHERE msg_key IS NOT NULL GROUP BY day, msg_key
),
bases AS (
    SELECT day, gender, count(*) FILTER (now = gender) AS users,
           count(*) FILTER (earlier IS DISTINCT FROM gender) AS gained,
           count(*) FILTER (now IS DISTINCT FROM gender) AS lost
    FROM (SELECT *, unnest(list_distinct([now, earlier])) AS gender FROM states) GROUP BY day, gender
),
activity AS (
    SELECT day, now AS gender, count(*) AS views, sum(viewtime) AS viewtime, count(DISTINCT userid) AS distinctusers
    FROM (SELECT *, arrived_at::DATE AS day FROM valid) JOIN states USING (day, userid) GROUP BY ALL
)
SELECT day, gender, users, gained, lost, coalesce(views, 0) AS views, coalesce(viewtime, 0)::BIGINT AS viewtime,
       coalesce(distinctusers, 0) AS distinctusers
FROM bases LEFT JOIN activity USING (day, gender)"""
