"""Reference SQL (DuckDB dialect) for the document, box and feed jobs.

JSON-valued outputs are meant to be compared as JSON values, not as text.
"""

from incidentlake.schemas import RAW_FIELDS

_IS_OBJECT = "(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END)"


def _text(source: str, field: str, absent: str) -> str:
    """A top-level field as text: strings as is, other JSON as JSON text."""
    path = f"'$.\"{field}\"'"
    return (f"CASE WHEN json_type({source}, {path}) IS NULL THEN {absent} "
            f"WHEN json_type({source}, {path}) = 'NULL' THEN NULL "
            f"WHEN json_type({source}, {path}) = 'VARCHAR' THEN json_extract_string({source}, {path}) "
            f"ELSE CAST(json_extract({source}, {path}) AS VARCHAR) END")


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


DISCOVER_FIELDS_SQL = f"""
SELECT DISTINCT field FROM (
  SELECT unnest(json_keys(doc)) AS field FROM alert_docs WHERE {_IS_OBJECT}
) WHERE field <> '_id'
"""

FLATTEN_ALERT_DOCUMENTS_SQL = (
    "SELECT _id, "
    + ", ".join(f"coalesce({_text('doc', f, 'NULL')}, '') AS \"{f}\"" for f in RAW_FIELDS)
    + f" FROM alert_docs WHERE {_IS_OBJECT}"
)

FILL_PLACEHOLDERS_SQL = """
WITH numbered AS (
  SELECT _id, doc, row_number() OVER (ORDER BY _seq, _id) - 1 AS ordinal,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM alert_docs)
SELECT _id, ordinal, """ + ", ".join(
    f"CASE WHEN list_contains(keys, '{f}') THEN {_text('doc', f, 'NULL')} "
    f"ELSE 'sin-{f}-' || ordinal END AS \"{f}\"" for f in ("uuid", "reportBy", "street")
) + " FROM numbered"

CURRENT_ALERTS_SQL = f"""
WITH keyed AS (
  SELECT {_trim("json_extract_string(doc, '$.uuid')")} AS uuid, _id, _seq, doc
  FROM alert_docs
  WHERE {_IS_OBJECT} AND json_type(doc, '$.uuid') = 'VARCHAR')
SELECT uuid, arg_max(_id, _seq) AS _id, max(_seq) AS _seq, arg_max(doc, _seq) AS doc,
       count(*) AS versions
FROM keyed WHERE uuid <> '' GROUP BY uuid
"""

HAS_ENOUGH_ALERTS_SQL = """
SELECT count(*) AS documents, CAST(60000 AS BIGINT) AS minimum, count(*) >= 60000 AS enough
FROM alert_docs
"""

FIRST_ALERTS_SQL = "SELECT _id, _seq, doc FROM alert_docs ORDER BY _seq LIMIT 100"

ALERT_AT_OFFSET_SQL = "SELECT _id, _seq, doc FROM alert_docs ORDER BY _seq LIMIT 1 OFFSET 12345"

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

LOCATED_DOCS_CTE = f"""
located AS (
  SELECT _id, doc,
    CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc, '$.location.y') IN {_NUMBER_TYPES}
         THEN CAST(json_extract(doc, '$.location.y') AS DOUBLE) END END AS lat,
    CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc, '$.location.x') IN {_NUMBER_TYPES}
         THEN CAST(json_extract(doc, '$.location.x') AS DOUBLE) END END AS lon
  FROM alert_docs
)
"""

_INSIDE = 'l.lat BETWEEN b.bottom AND b.top AND l.lon BETWEEN b."left" AND b."right"'

ALERTS_IN_BOXES_SQL = f"""
WITH {LOCATED_DOCS_CTE}
SELECT l._id, b.box_id, l.lat, l.lon FROM located l JOIN bounding_boxes b ON {_INSIDE}
"""

ALERTS_IN_ANY_BOX_SQL = f"""
WITH {LOCATED_DOCS_CTE}
SELECT l._id, l.doc FROM located l
WHERE EXISTS (SELECT 1 FROM bounding_boxes b WHERE {_INSIDE})
"""

ALERTS_OUTSIDE_BOXES_SQL = f"""
WITH {LOCATED_DOCS_CTE}
SELECT l._id, l.lat, l.lon,
       CASE WHEN l.lat IS NULL OR l.lon IS NULL THEN 'no_location' ELSE 'outside' END AS reason
FROM located l
WHERE l.lat IS NULL OR l.lon IS NULL
   OR NOT EXISTS (SELECT 1 FROM bounding_boxes b WHERE {_INSIDE})
"""

BOX_TYPE_COUNTS_SQL = f"""
WITH {LOCATED_DOCS_CTE},
typed AS (
  SELECT l.*, {_text('l.doc', 'type', 'NULL')} AS raw_type FROM located l WHERE json_valid(l.doc))
SELECT b.box_id,
       CASE WHEN raw_type IS NULL OR {_trim('raw_type')} = '' THEN NULL
            ELSE upper({_trim('raw_type')}) END AS type,
       count(*) AS alerts
FROM typed l JOIN bounding_boxes b ON {_INSIDE}
GROUP BY ALL
"""

_USABLE_BODY = ("CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
                "AND json_type(body, '$.alerts') = 'ARRAY' ELSE false END")

FEED_ALERTS_SQL = f"""
WITH arrays AS (
  SELECT poll_id, json_extract(body, '$.alerts[*]') AS a FROM feed_polls WHERE {_USABLE_BODY})
SELECT poll_id, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS alert FROM arrays
"""

USABLE_RESPONSES_SQL = """
SELECT poll_id, box_id, polled_at FROM feed_polls WHERE status = 200 AND contains(url, 'georss')
"""

_ALERT_COUNT = f"CASE WHEN {_USABLE_BODY} THEN json_array_length(body, '$.alerts') ELSE 0 END"

ADMIT_UNTIL_QUOTA_SQL = f"""
WITH counted AS (
  SELECT poll_id, CAST({_ALERT_COUNT} AS INTEGER) AS n
  FROM feed_polls WHERE status = 200 AND contains(url, 'georss')),
totals AS (
  SELECT poll_id, n, CAST(coalesce(sum(n) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                AND 1 PRECEDING), 0) AS BIGINT) AS total_before
  FROM counted)
SELECT * FROM totals WHERE total_before < 60000
"""

POLL_HEALTH_BY_BOX_SQL = f"""
SELECT box_id, count(*) AS polls,
  count(*) FILTER (WHERE status = 200 AND contains(url, 'georss')) AS ok,
  count(*) FILTER (WHERE status <> 200) AS failed,
  count(*) FILTER (WHERE status = 200 AND NOT contains(url, 'georss')) AS old_endpoint,
  count(*) FILTER (WHERE status = 200 AND contains(url, 'georss')
                   AND NOT coalesce({_USABLE_BODY}, false)) AS no_alerts,
  CAST(coalesce(sum(CASE WHEN status = 200 AND contains(url, 'georss') THEN {_ALERT_COUNT} ELSE 0 END), 0)
       AS BIGINT) AS alerts
FROM feed_polls GROUP BY box_id
"""

INGEST_FEED_POLLS_SQL = f"""
WITH counted AS (
  SELECT poll_id, CAST({_ALERT_COUNT} AS INTEGER) AS n
  FROM feed_polls WHERE status = 200 AND contains(url, 'georss')),
admitted AS (
  SELECT poll_id FROM (
    SELECT poll_id, coalesce(sum(n) OVER (ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS total_before FROM counted)
  WHERE total_before < 60000),
arrays AS (
  SELECT poll_id, json_extract(body, '$.alerts[*]') AS a FROM feed_polls
  WHERE poll_id IN (SELECT poll_id FROM admitted) AND {_USABLE_BODY}),
elements AS (
  SELECT poll_id, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS alert FROM arrays)
SELECT poll_id, pos,
       CASE WHEN json_type(alert) = 'OBJECT' THEN json_merge_patch(alert, '{{"comments": null}}')
            ELSE alert END AS doc
FROM elements
"""

FLAT_EXPORT_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({_text('doc', f, 'NULL')}, '') AS \"{f}\"" for f in RAW_FIELDS)
    + f" FROM alert_docs WHERE {_IS_OBJECT}"
)

STREAM_INGEST_FEED_SQL = f"""
WITH arrays AS (
  SELECT poll_id, json_extract(body, '$.alerts[*]') AS a FROM feed_polls
  WHERE status = 200 AND contains(url, 'georss') AND {_USABLE_BODY}),
elements AS (
  SELECT poll_id, CAST(unnest(range(len(a))) AS INTEGER) AS pos, unnest(a) AS alert FROM arrays)
SELECT poll_id, pos,
       CASE WHEN json_type(alert) = 'OBJECT' THEN json_merge_patch(alert, '{{"comments": null}}')
            ELSE alert END AS doc
FROM elements
"""

ALERT_LIFETIMES_SQL = f"""
WITH arrays AS (
  SELECT poll_id, box_id, polled_at, json_extract(body, '$.alerts[*]') AS a FROM feed_polls
  WHERE status = 200 AND contains(url, 'georss') AND {_USABLE_BODY}),
elements AS (SELECT poll_id, box_id, polled_at, unnest(a) AS alert FROM arrays),
keyed AS (
  SELECT poll_id, box_id, polled_at,
         {_trim("json_extract_string(alert, '$.uuid')")} AS uuid
  FROM elements WHERE json_type(alert, '$.uuid') = 'VARCHAR')
SELECT uuid, count(DISTINCT poll_id) AS polls, count(*) AS sightings, min(polled_at) AS first_seen,
       max(polled_at) AS last_seen, count(DISTINCT box_id) AS boxes,
       (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) // 1000000 AS lifetime_s
FROM keyed WHERE uuid <> '' GROUP BY uuid
"""

BOX_HOURLY_INCIDENTS_SQL = f"""
WITH {LOCATED_DOCS_CTE},
timed AS (
  SELECT l.*, {_trim(_text('l.doc', 'pubMillis', 'NULL'))} AS pm,
         {_trim(_text('l.doc', 'uuid', 'NULL'))} AS uuid
  FROM located l WHERE json_valid(l.doc)),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(pm, '[+-]?[0-9]+') THEN TRY_CAST(pm AS BIGINT)
                 ELSE TRY_CAST(trunc(TRY_CAST(pm AS DOUBLE)) AS BIGINT) END AS ms
  FROM timed)
SELECT b.box_id, make_timestamp(CAST(floor(ms / 3600000) * 3600000 * 1000 AS BIGINT)) AS hour,
       count(*) AS documents, count(DISTINCT CASE WHEN uuid <> '' THEN uuid END) AS alerts
FROM parsed l JOIN bounding_boxes b ON {_INSIDE}
WHERE ms IS NOT NULL
GROUP BY ALL
"""
