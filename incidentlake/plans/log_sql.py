"""Reference SQL (DuckDB dialect) for the log jobs."""

_INDEX = "'logstash-' || strftime(timezone('UTC', l.ts), '%Y.%m.%d')"

LOG_VOLUME_BY_INDEX_SQL = f"""
SELECT {_INDEX} AS "index", c.name, count(*) AS lines,
       CAST(coalesce(sum(strlen(l.message)), 0) AS BIGINT) AS bytes
FROM log_lines l LEFT JOIN containers c ON c.container_id = l.container_id
GROUP BY ALL
"""

ORPHAN_LOG_LINES_SQL = """
SELECT l.path, l.line_no, l.ts, l.container_id, l.message,
       CASE WHEN l.container_id IS NULL THEN 'no_container_id' ELSE 'unknown_container' END AS reason
FROM log_lines l
WHERE l.container_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM containers c WHERE c.container_id = l.container_id)
"""

SHIP_LOGS_DAILY_SQL = f"""
SELECT {_INDEX} AS "index", l.path, l.line_no, l.ts, l.container_id, l.message,
       c.name, c.image, c.host
FROM log_lines l LEFT JOIN containers c ON c.container_id = l.container_id
"""
