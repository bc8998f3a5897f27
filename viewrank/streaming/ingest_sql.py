"""DuckDB reference query for the deduplicated views."""

from viewrank.plans.inputs_sql import INPUT_CTES

DISTINCT_VIEWS = f"{INPUT_CTES} SELECT DISTINCT ts, userid, pageid, viewtime FROM valid"
