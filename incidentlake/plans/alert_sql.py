"""Reference SQL (DuckDB dialect) stating what the alert report jobs return.

Each constant reads the input tables by name and states one job's result in
plain SQL; the test suite runs them in DuckDB and compares with the Spark
jobs.  ``CLEAN_ROWS_CTE`` is the shared cleaning step.
"""

from incidentlake.schemas import RAW_FIELDS


def _trim(expr: str) -> str:
    # Strip U+0000..U+0020 from both ends.
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {_trim(expr)} = '')"


_RAW_COLUMNS = ", ".join(f'"{f}"' for f in RAW_FIELDS)
_KEYS = ["uuid", "type", "city", "street", '"pubMillis"']

CLEAN_ROWS_CTE = f"""
distinct_rows AS (SELECT DISTINCT {_RAW_COLUMNS} FROM raw_alerts),
valid_rows AS (
  SELECT * FROM distinct_rows
  WHERE {" AND ".join("NOT " + _blank(k) for k in _KEYS)}
),
clean AS (
  SELECT uuid,
         upper({_trim("type")}) AS type,
         upper({_trim("city")}) AS city,
         upper({_trim("street")}) AS street,
         CASE WHEN regexp_full_match({_trim('"pubMillis"')}, '[+-]?[0-9]+')
              THEN TRY_CAST({_trim('"pubMillis"')} AS BIGINT)
              ELSE TRY_CAST(trunc(TRY_CAST({_trim('"pubMillis"')} AS DOUBLE)) AS BIGINT)
         END AS "timestamp"
  FROM valid_rows
),
clean_days AS (
  SELECT *, CASE WHEN "timestamp" >= 0 THEN "timestamp" // 86400000
                 ELSE -((-"timestamp") // 86400000) END AS day_epoch
  FROM clean
)
"""

CLEAN_ALERT_RECORDS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

DISTINCT_ALERTS_SQL = f"SELECT DISTINCT {_RAW_COLUMNS} FROM raw_alerts"

_reason = "CASE " + " ".join(
    f"WHEN {_blank(k)} THEN '{k.strip(chr(34))}'" for k in _KEYS) + " END"
_kind = "CASE " + " ".join(
    f"WHEN {_blank(k)} THEN CASE WHEN {k} IS NULL THEN 'null' ELSE 'blank' END" for k in _KEYS) + " END"

INVALID_ALERT_QUARANTINE_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT {_RAW_COLUMNS} FROM raw_alerts)
SELECT {_RAW_COLUMNS}, {_reason} AS reason, {_kind} AS kind
FROM distinct_rows WHERE {_reason} IS NOT NULL
"""

ANALYSIS_BY_CITY_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT city, count(uuid) AS total_incidents FROM clean GROUP BY city"
ANALYSIS_BY_TYPE_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT type, count(uuid) AS total_incidents FROM clean GROUP BY type"
ANALYSIS_BY_TYPE_CITY_SQL = (f"WITH {CLEAN_ROWS_CTE} SELECT type, city, count(uuid) AS total_incidents "
                             "FROM clean GROUP BY type, city")
ANALYSIS_BY_STREET_CITY_SQL = (f"WITH {CLEAN_ROWS_CTE} SELECT street, city, count(uuid) AS total_incidents "
                               "FROM clean GROUP BY street, city")
ANALYSIS_BY_DAY_SQL = (f"WITH {CLEAN_ROWS_CTE} SELECT day_epoch, count(day_epoch) AS total_incidents "
                       "FROM clean_days GROUP BY day_epoch")

INCIDENT_REPORTS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT 'by_city' AS report, NULL::VARCHAR AS type, city, NULL::VARCHAR AS street, NULL::BIGINT AS day_epoch,
       count(uuid) AS total_incidents FROM clean GROUP BY city
UNION ALL
SELECT 'by_type', type, NULL, NULL, NULL, count(uuid) FROM clean GROUP BY type
UNION ALL
SELECT 'by_type_city', type, city, NULL, NULL, count(uuid) FROM clean GROUP BY type, city
UNION ALL
SELECT 'by_street_city', NULL, city, street, NULL, count(uuid) FROM clean GROUP BY street, city
UNION ALL
SELECT 'by_day', NULL, NULL, NULL, day_epoch, count(day_epoch) FROM clean_days GROUP BY day_epoch
"""

TYPE_CITY_SPAN_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT type, city, count(uuid) AS count, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM clean GROUP BY type, city
"""

DAILY_TYPE_CITY_COUNTS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT day_epoch, type, city, count(uuid) AS total_incidents FROM clean_days GROUP BY day_epoch, type, city
"""

TOP_STREETS_BY_CITY_SQL = f"""
WITH {CLEAN_ROWS_CTE},
counts AS (SELECT city, street, count(uuid) AS total_incidents FROM clean GROUP BY city, street),
ranked AS (
  SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY total_incidents DESC,
                                       street COLLATE "binary" ASC) AS INTEGER) AS rank,
         street, total_incidents FROM counts)
SELECT * FROM ranked WHERE rank <= 5
"""

ALERT_SIGHTINGS_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT uuid, count(uuid) AS sightings, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(DISTINCT type) AS types
FROM clean GROUP BY uuid
"""

NUMBER_REPORT_ROWS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
counts AS (SELECT street, city, count(uuid) AS total_incidents FROM clean GROUP BY street, city)
SELECT street, city, total_incidents,
       row_number() OVER (ORDER BY street COLLATE "binary", city COLLATE "binary") - 1 AS ordinal
FROM counts
"""

# Exact figures that the approximate jobs estimate; used for tolerance checks.
EXACT_DISTINCT_ALERTS_BY_CITY_SQL = f"""
WITH {CLEAN_ROWS_CTE} SELECT city, count(DISTINCT uuid) AS alerts FROM clean GROUP BY city
"""

EXACT_STREET_CITY_SHARES_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT street, city, count(*) AS total_incidents, (SELECT count(*) FROM clean) AS clean_rows
FROM clean GROUP BY street, city
"""

PUBLISH_REPORT_DOCUMENTS_SQL = f"""
WITH {CLEAN_ROWS_CTE},
by_city AS (SELECT city, count(uuid) AS n FROM clean GROUP BY city),
by_type AS (SELECT type, count(uuid) AS n FROM clean GROUP BY type),
by_type_city AS (SELECT type, city, count(uuid) AS n FROM clean GROUP BY type, city),
by_street_city AS (SELECT street, city, count(uuid) AS n FROM clean GROUP BY street, city),
by_day AS (SELECT day_epoch, count(day_epoch) AS n FROM clean_days GROUP BY day_epoch)
SELECT 'clean_alerts_analysis_by_city' AS "index",
       'analysis_by_city-' || (row_number() OVER (ORDER BY city COLLATE "binary" NULLS FIRST) - 1) AS id,
       [coalesce(city, ''), CAST(n AS VARCHAR)] AS fields FROM by_city
UNION ALL
SELECT 'clean_alerts_analysis_by_type',
       'analysis_by_type-' || (row_number() OVER (ORDER BY type COLLATE "binary" NULLS FIRST) - 1),
       [coalesce(type, ''), CAST(n AS VARCHAR)] FROM by_type
UNION ALL
SELECT 'clean_alerts_analysis_by_type_city',
       'analysis_by_type_city-' || (row_number() OVER (ORDER BY type COLLATE "binary" NULLS FIRST,
                                                        city COLLATE "binary" NULLS FIRST) - 1),
       [coalesce(type, ''), coalesce(city, ''), CAST(n AS VARCHAR)] FROM by_type_city
UNION ALL
SELECT 'clean_alerts_analysis_by_street_city',
       'analysis_by_street_city-' || (row_number() OVER (ORDER BY street COLLATE "binary" NULLS FIRST,
                                                          city COLLATE "binary" NULLS FIRST) - 1),
       [coalesce(street, ''), coalesce(city, ''), CAST(n AS VARCHAR)] FROM by_street_city
UNION ALL
SELECT 'clean_alerts_analysis_by_day',
       'analysis_by_day-' || (row_number() OVER (ORDER BY day_epoch NULLS FIRST) - 1),
       [coalesce(CAST(day_epoch AS VARCHAR), ''), CAST(n AS VARCHAR)] FROM by_day
"""


def reports_over(source_sql: str) -> str:
    """The five-report statement with ``raw_alerts`` replaced by a subquery."""
    return INCIDENT_REPORTS_SQL.replace("FROM raw_alerts", f"FROM ({source_sql}) AS flat")

VERIFY_LOAD_SQL = f"""
WITH f AS (SELECT count(*) AS n,
  CAST(coalesce(sum({" + ".join(f'coalesce(strlen("{c}"), 0)' for c in RAW_FIELDS)}), 0) AS BIGINT) AS b
  FROM raw_alerts)
SELECT n AS source_rows, n AS copy_rows, b AS source_bytes, b AS copy_bytes, true AS matches FROM f
"""

# Every run of hours of every city is scored, so this serves for short calendars only.
UNUSUAL_INCIDENT_SPELLS_SQL = f"""
WITH {CLEAN_ROWS_CTE.strip().rstrip(",")},
hourly AS (
  SELECT city, CAST(floor("timestamp" / 3600000.0) AS BIGINT) AS hour, count(DISTINCT uuid) AS n
  FROM clean WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT day * 24 + h AS hour, h, row_number() OVER (ORDER BY day, h) AS slot
  FROM (SELECT DISTINCT CAST(floor(hour / 24.0) AS BIGINT) AS day FROM hourly), range(24) AS hours(h)
),
filled AS (
  SELECT city, slot, calendar.hour, h, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT city FROM hourly) CROSS JOIN calendar LEFT JOIN hourly USING (city, hour)
),
usual AS (SELECT *, sum(n) OVER (PARTITION BY city, h) AS u, count(*) OVER (PARTITION BY city, h) AS days FROM filled),
sums AS (
  SELECT *, sum(n) OVER upto AS n_upto, sum(u) OVER upto AS u_upto
  FROM usual WINDOW upto AS (PARTITION BY city ORDER BY slot)
),
runs AS (
  SELECT a.city, a.hour, a.slot, b.slot - a.slot + 1 AS hours, b.n_upto - a.n_upto + a.n AS n,
         (b.u_upto - a.u_upto + a.u) / a.days AS u
  FROM sums a JOIN sums b ON a.city = b.city AND a.slot <= b.slot
)
SELECT city, epoch_ms(CAST(hour * 3600000 AS BIGINT)) AS started, hours, CAST(n AS BIGINT) AS alerts, u AS usual,
       n * ln(n / u) - n + u AS score
FROM runs WHERE n > u
QUALIFY row_number() OVER (PARTITION BY city ORDER BY score DESC, hours, slot) = 1
"""
