"""Reference SQL (DuckDB dialect) for the cache jobs.

The replays are stated as recursive CTEs that walk each key's requests in
order carrying the cache state, which is the definition itself.
"""


def _repeat_flags(ttl_list: str) -> str:
    """CTEs ``ord`` and ``flags``: the fill-on-miss replay for each lifetime."""
    return f"""
ttls(ttl_s) AS (SELECT unnest({ttl_list})),
ord AS (
  SELECT t.ttl_s, l.request_id, l.key, l.ms,
         row_number() OVER (PARTITION BY t.ttl_s, l.key ORDER BY l.ms, l.request_id) AS rn
  FROM lookups l CROSS JOIN ttls t),
flags(ttl_s, key, rn, request_id, ms, hit, expires_ms) AS (
  SELECT ttl_s, key, rn, request_id, ms, false, ms + ttl_s * 1000 FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.ttl_s, o.key, o.rn, o.request_id, o.ms, o.ms < f.expires_ms,
         CASE WHEN o.ms < f.expires_ms THEN f.expires_ms ELSE o.ms + o.ttl_s * 1000 END
  FROM flags f JOIN ord o ON o.ttl_s = f.ttl_s AND o.key = f.key AND o.rn = f.rn + 1)
"""


_FLAGS_60 = _repeat_flags("[60]")

FLAG_REPEATS_WITHIN_TTL_SQL = f"""
WITH RECURSIVE {_FLAGS_60}
SELECT request_id, key, ms, hit, expires_ms FROM flags
"""

CACHE_HIT_RATE_SQL = f"""
WITH RECURSIVE {_FLAGS_60}
SELECT (SELECT count(*) FROM lookups) AS requests,
       (SELECT count(*) FROM flags WHERE NOT hit) AS misses,
       CASE WHEN (SELECT count(*) FROM lookups) = 0 THEN NULL
            ELSE ((SELECT count(*) FROM lookups) - (SELECT count(*) FROM flags WHERE NOT hit)) * 100.0
                 / (SELECT count(*) FROM lookups) END AS hit_rate
"""

HIT_RATE_BY_TTL_SQL = "WITH RECURSIVE " + _repeat_flags("[60, 300, 3600, 21600]") + """
SELECT CAST(ttl_s AS BIGINT) AS ttl_s, count(*) AS requests, count(*) FILTER (WHERE NOT hit) AS misses,
       (count(*) - count(*) FILTER (WHERE NOT hit)) * 100.0 / count(*) AS hit_rate
FROM flags GROUP BY ttl_s
"""

HIT_RATE_BY_DAY_SQL = f"""
WITH RECURSIVE {_FLAGS_60}
SELECT DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS day, count(*) AS requests,
       count(*) FILTER (WHERE NOT hit) AS misses,
       (count(*) - count(*) FILTER (WHERE NOT hit)) * 100.0 / count(*) AS hit_rate
FROM flags GROUP BY day
"""

USABLE_WRITES_CTE = """
usable AS (
  SELECT key, written_ms, seq, value, written_ms + 1000 * coalesce(ttl_s, 60) AS expires_at
  FROM cache_writes WHERE value IS NOT NULL AND coalesce(ttl_s, 60) > 0),
served AS (
  SELECT l.request_id, l.key, l.ms, u.written_ms, u.value, u.expires_at
  FROM lookups l LEFT JOIN (
    SELECT l2.request_id, u.*, row_number() OVER (PARTITION BY l2.request_id
                                                  ORDER BY u.written_ms DESC, u.seq DESC) AS rn
    FROM lookups l2 JOIN usable u ON u.key = l2.key AND u.written_ms <= l2.ms) u
  ON u.request_id = l.request_id AND u.rn = 1)
"""

LOOKUP_WITH_TTL_SQL = f"""
WITH {USABLE_WRITES_CTE}
SELECT request_id, coalesce(ms < expires_at, false) AS hit,
       CASE WHEN ms < expires_at THEN value END AS value,
       CASE WHEN ms < expires_at THEN written_ms END AS written_ms
FROM served
"""

STALE_CACHE_READS_SQL = f"""
WITH {USABLE_WRITES_CTE}
SELECT request_id, key, ms, written_ms, ms - expires_at AS expired_for_ms
FROM served WHERE expires_at IS NOT NULL AND ms >= expires_at
"""

FALLBACK_CTE = """
fb AS (SELECT id, arg_min(source, seq) AS source FROM fallback_docs WHERE id IS NOT NULL GROUP BY id)
"""

LOOKUP_WITH_FALLBACK_SQL = f"""
WITH {USABLE_WRITES_CTE}, {FALLBACK_CTE}
SELECT s.request_id,
       CASE WHEN s.ms < s.expires_at THEN 'hit' WHEN fb.source IS NOT NULL THEN 'fallback'
            ELSE 'not_found' END AS outcome,
       coalesce(s.ms < s.expires_at, false) AS hit,
       CASE WHEN s.ms < s.expires_at THEN s.value ELSE fb.source END AS value
FROM served s LEFT JOIN fb ON fb.id = s.key
"""

REPLAY_CACHE_WITH_FALLBACK_SQL = f"""
WITH RECURSIVE {FALLBACK_CTE},
usable AS (
  SELECT key, written_ms, seq, value, written_ms + 1000 * coalesce(ttl_s, 60) AS expires_at
  FROM cache_writes WHERE value IS NOT NULL AND coalesce(ttl_s, 60) > 0),
ev AS (
  SELECT key, written_ms AS t, 0 AS kind, seq AS tie, CAST(NULL AS BIGINT) AS request_id,
         value, expires_at FROM usable
  UNION ALL
  SELECT key, ms, 1, request_id, request_id, NULL, NULL FROM lookups),
ord AS (
  SELECT ev.*, fb.source,
         row_number() OVER (PARTITION BY ev.key ORDER BY t, kind, tie) AS rn
  FROM ev LEFT JOIN fb ON fb.id = ev.key),
r(key, rn, request_id, outcome, out_value, cur_exp, cur_val) AS (
  SELECT DISTINCT key, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR) FROM ord
  UNION ALL
  SELECT o.key, o.rn, o.request_id,
    CASE WHEN o.kind = 0 THEN NULL
         WHEN r.cur_exp IS NOT NULL AND o.t < r.cur_exp THEN 'hit'
         WHEN o.source IS NOT NULL THEN 'fallback' ELSE 'not_found' END,
    CASE WHEN o.kind = 0 THEN NULL
         WHEN r.cur_exp IS NOT NULL AND o.t < r.cur_exp THEN r.cur_val
         WHEN o.source IS NOT NULL THEN o.source END,
    CASE WHEN o.kind = 0 THEN o.expires_at
         WHEN r.cur_exp IS NOT NULL AND o.t < r.cur_exp THEN r.cur_exp
         WHEN o.source IS NOT NULL THEN o.t + 60000 ELSE r.cur_exp END,
    CASE WHEN o.kind = 0 THEN o.value
         WHEN r.cur_exp IS NOT NULL AND o.t < r.cur_exp THEN r.cur_val
         WHEN o.source IS NOT NULL THEN o.source ELSE r.cur_val END
  FROM r JOIN ord o ON o.key = r.key AND o.rn = r.rn + 1)
SELECT request_id, outcome, out_value AS value FROM r WHERE request_id IS NOT NULL
"""

HOT_LOOKUP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, key COLLATE "binary") AS INTEGER) AS rank,
       key, requests
FROM (SELECT key, count(*) AS requests FROM lookups GROUP BY key)
ORDER BY requests DESC, key COLLATE "binary" LIMIT 10
"""

EXACT_DISTINCT_KEYS_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS day, count(*) AS requests,
       count(DISTINCT key) AS keys
FROM lookups GROUP BY day
"""

CACHE_WRITE_EFFECTIVENESS_SQL = f"""
WITH {USABLE_WRITES_CTE},
picked AS (
  SELECT l.request_id, l.ms, u.seq, u.expires_at,
         row_number() OVER (PARTITION BY l.request_id ORDER BY u.written_ms DESC, u.seq DESC) AS rn
  FROM lookups l JOIN usable u ON u.key = l.key AND u.written_ms <= l.ms),
hits AS (SELECT seq, ms FROM picked WHERE rn = 1 AND ms < expires_at)
SELECT u.seq, u.key, u.written_ms, u.expires_at AS expires_ms,
       count(h.ms) AS lookups_served, min(h.ms) AS first_served_ms, max(h.ms) AS last_served_ms
FROM usable u LEFT JOIN hits h ON h.seq = u.seq
GROUP BY u.seq, u.key, u.written_ms, u.expires_at
"""

# Compares each repeated lookup with all between it and the one before, so this serves for small logs only.
LRU_CAPACITY_CURVE_SQL = """
WITH numbered AS (SELECT key, row_number() OVER (ORDER BY ms, request_id) AS place FROM lookups),
repeated AS (SELECT place, lag(place) OVER (PARTITION BY key ORDER BY place) AS earlier FROM numbered),
needed AS (
  SELECT r.place, count(DISTINCT n.key) AS entries
  FROM repeated r JOIN numbered n ON n.place >= r.earlier AND n.place < r.place GROUP BY r.place
),
sizes AS (SELECT unnest(range(1, (SELECT count(DISTINCT key) FROM lookups) + 1)) AS entries)
SELECT s.entries, count(n.place) AS hits, count(n.place) / (SELECT count(*) FROM lookups) * 100 AS hit_rate
FROM sizes s LEFT JOIN needed n ON n.entries <= s.entries GROUP BY s.entries
"""
