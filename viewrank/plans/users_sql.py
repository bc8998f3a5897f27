"""DuckDB SQL queries for the user and view enrichment reports."""

from viewrank.plans.inputs_sql import (
    INPUT_CTES,
    ENRICHED_VIEWS_CTES,
    ENRICHED_VIEWS_AS_OF_CTES,
)

_VIEW_COLUMNS = "log_partition, log_offset, ts, userid, pageid, viewtime"

USERS_LATEST = f"""{INPUT_CTES}
SELECT msg_key AS userid, profile.gender, profile.regionid, profile.registertime, profile.userid AS profile_userid
FROM last_records WHERE profile IS NOT NULL"""

USER_HISTORY = """
WITH records AS (
    SELECT DISTINCT msg_key, log_offset, log_partition, arrived_at,
           profile IS NULL AS deleted, profile.gender, profile.regionid
    FROM user_changes WHERE msg_key IS NOT NULL
),
openings AS (
    SELECT * FROM records
    WINDOW in_order AS (PARTITION BY msg_key ORDER BY log_offset, log_partition)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER in_order
         OR gender IS DISTINCT FROM lag(gender) OVER in_order
         OR regionid IS DISTINCT FROM lag(regionid) OVER in_order
)
SELECT msg_key, row_number() OVER versions AS version, deleted, gender, regionid,
       arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to
FROM openings WINDOW versions AS (PARTITION BY msg_key ORDER BY log_offset, log_partition)"""

LINKED_ACCOUNTS = f"""{INPUT_CTES},
named AS (SELECT msg_key AS a, coalesce(profile.userid, msg_key) AS b FROM last_records WHERE profile IS NOT NULL),
links AS (SELECT a, b FROM named UNION SELECT b, a FROM named),
persons AS (
    WITH RECURSIVE reach(userid, other) AS (
        SELECT a, a FROM links UNION SELECT userid, b FROM reach JOIN links ON a = other
    )
    SELECT userid, min(other) AS person_id FROM reach GROUP BY userid
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS accounts FROM persons"""

ENRICHED_VIEWS = f"{ENRICHED_VIEWS_CTES} SELECT {_VIEW_COLUMNS}, gender, profile_userid, regionid FROM known"

ENRICHED_VIEWS_AS_OF = f"{ENRICHED_VIEWS_AS_OF_CTES} SELECT {_VIEW_COLUMNS}, gender, regionid, user_offset FROM known"

DISCARDED_VIEWS = f"""{INPUT_CTES}
SELECT userid,
       CASE WHEN u.msg_key IS NULL THEN 'unknown' WHEN u.profile IS NULL THEN 'deleted' ELSE 'no_gender' END AS reason,
       count(*) AS views, sum(viewtime)::BIGINT AS viewtime, min(v.ts) AS first_ts, max(v.ts) AS last_ts
FROM valid v LEFT JOIN last_records u ON u.msg_key = v.userid
WHERE u.profile.gender IS NULL GROUP BY ALL"""

GENDER_RESTATEMENT = f"""{ENRICHED_VIEWS_AS_OF_CTES}
SELECT r.gender AS gender_then, u.profile.gender AS gender_now,
       count(*) AS views, sum(viewtime)::BIGINT AS viewtime, count(DISTINCT v.userid) AS distinctusers
FROM valid v
LEFT JOIN records_on_arrival r ON r.userid = v.userid AND r.arrived_at = v.arrived_at
LEFT JOIN last_records u ON u.msg_key = v.userid
GROUP BY ALL"""
