"""Reference SQL for the jobs, in DuckDB's dialect, over the exported tables
registered as views under their own names.

Each constant states in plain SQL what one job returns, written directly
from the job's definition rather than from its Spark plan: windows over
whole keys, joins with range conditions, no slicing. The tests run both and
compare the rows.
"""

from __future__ import annotations


def _split(text: str, delim: str) -> str:
    """Java-style split: trailing empty fields dropped, delimiter-only text
    gives no fields, empty text one empty field."""
    stripped = f"regexp_replace({text}, '{delim}+$', '')"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL "
        f"WHEN {text} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, '{delim}') END"
    )


_INT = "'[+-]?[0-9]+'"

MESSAGES_CTE = f"""
msg_raw AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM message_log),
msg_split AS (SELECT *, {_split('payload', '#')} AS f FROM msg_raw),
msg_decoded AS (
  SELECT *, coalesce(len(f) >= 4 AND regexp_full_match(f[1], {_INT})
                     AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS ok
  FROM msg_split
),
messages AS (
  SELECT log_partition, log_offset, record_ts, record_key,
         TRY_CAST(f[1] AS BIGINT) AS ts_ms, f[2] AS sender, f[3] AS receiver, f[4] AS body,
         epoch_us(record_ts) // 1000 AS inbox_ms
  FROM msg_decoded WHERE ok
)"""

USERS_CTE = f"""
user_raw AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM user_changelog),
user_split AS (SELECT *, {_split('payload', '#')} AS f FROM user_raw),
user_decoded AS (
  SELECT *, payload IS NULL AS is_delete, (payload IS NULL OR len(f) >= 2) AS ok FROM user_split
),
user_changes AS (
  SELECT user_key, log_partition, log_offset, record_ts, is_delete,
         CASE WHEN NOT is_delete THEN f[1] END AS first_name,
         CASE WHEN NOT is_delete THEN f[2] END AS last_name
  FROM user_decoded WHERE ok
)"""

TRADES_CTE = f"""
trade_raw AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM trade_log),
trade_split AS (
  SELECT *, {_split('payload', ',')} AS f,
         try_strptime(regexp_extract(source_file, '([0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}})\\.csv$', 1),
                      '%d-%m-%Y')::DATE AS trade_day
  FROM trade_raw
),
trade_decoded AS (
  SELECT *, coalesce(len(f) >= 5 AND regexp_full_match(f[5], {_INT})
                     AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false) AS ok
  FROM trade_split
),
trades AS (
  SELECT log_partition, log_offset, record_ts, source_file, line_no, f[1] AS trade_time,
         f[2] AS buyer, f[3] AS seller, f[4] AS stock, TRY_CAST(f[5] AS INTEGER) AS number,
         trade_day
  FROM trade_decoded WHERE ok
)"""

STEPS_CTE = f"""
step_raw AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM step_log),
step_text AS (
  SELECT *, regexp_replace(regexp_replace(payload, '\\s+$', ''), ',$', '') AS t FROM step_raw
),
step_json AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS j FROM step_text
),
step_typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.processId') AS pt, json_type(j, '$.order') AS ot,
         json_extract_string(j, '$.order') AS os, json_extract_string(j, '$.processId') AS ps
  FROM step_json
),
step_decoded AS (
  SELECT *,
    CASE WHEN ot IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(os AS INTEGER)
         WHEN ot = 'VARCHAR' AND regexp_full_match(os, {_INT}) THEN TRY_CAST(os AS INTEGER)
    END AS ord_value,
    coalesce(jt = 'OBJECT'
      AND (pt IS NULL OR pt IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'))
      AND (ot IS NULL OR ot = 'NULL'
           OR (ot IN ('BIGINT', 'UBIGINT') AND TRY_CAST(os AS INTEGER) IS NOT NULL)
           OR (ot = 'VARCHAR' AND regexp_full_match(os, {_INT}) AND TRY_CAST(os AS INTEGER) IS NOT NULL)),
      false) AS ok
  FROM step_typed
),
steps AS (
  SELECT log_partition, log_offset, record_ts,
         CASE WHEN pt IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN ps END AS process_id,
         ord_value AS ord
  FROM step_decoded WHERE ok
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


DECODED_MESSAGES_SQL = _with(MESSAGES_CTE) + """
SELECT d.log_partition, d.log_offset, d.record_key, d.ok,
       m.ts_ms, m.sender, m.receiver, m.body
FROM msg_decoded d LEFT JOIN messages m USING (log_partition, log_offset)
"""

RECEIVER_COUNTS_SQL = _with(MESSAGES_CTE) + """
SELECT receiver, count(*)::BIGINT AS message_count FROM messages GROUP BY receiver
"""

EXPORT_DELIMITED_SQL = _with(MESSAGES_CTE) + """
SELECT log_partition, log_offset,
       ts_ms::VARCHAR || '#' || sender || '#' || receiver || '#' || body AS line
FROM messages
"""

SENDER_RECEIVER_PAIRS_SQL = _with(MESSAGES_CTE) + """
SELECT sender, receiver, count(*)::BIGINT AS messages,
       min(record_ts) AS first_arrival, max(record_ts) AS last_arrival
FROM messages GROUP BY sender, receiver
"""

RESENT_MESSAGES_SQL = _with(MESSAGES_CTE) + """
SELECT sender, receiver, body, count(*)::BIGINT AS copies,
       min(record_ts) AS first_arrival, max(record_ts) AS last_arrival
FROM messages GROUP BY sender, receiver, body HAVING count(*) >= 2
"""

RECEIVER_DAILY_COUNTS_SQL = _with(MESSAGES_CTE) + """
SELECT receiver, (DATE '1970-01-01' + (ts_ms // 86400000)::INTEGER) AS event_day,
       count(*)::BIGINT AS messages
FROM messages WHERE ts_ms >= 0 GROUP BY ALL
"""

COUNT_UPDATES_SQL = _with(MESSAGES_CTE) + """
SELECT log_partition, log_offset, receiver,
       row_number() OVER (PARTITION BY receiver ORDER BY record_ts, log_partition, log_offset)::BIGINT
         AS running_count
FROM messages
"""

INBOX_FLAT_SQL = _with(MESSAGES_CTE) + """
SELECT receiver,
       row_number() OVER (PARTITION BY receiver ORDER BY record_ts, log_partition, log_offset)::BIGINT
         AS position,
       log_partition, log_offset, ts_ms AS sender_time, inbox_ms AS inbox_time, sender,
       body AS message
FROM messages
"""

RECEIVER_INBOXES_SQL = _with(MESSAGES_CTE) + """
SELECT receiver, count(*)::BIGINT AS message_count,
       list({'sender_time': ts_ms, 'inbox_time': inbox_ms, 'sender': sender, 'message': body}
            ORDER BY record_ts, log_partition, log_offset) AS messages
FROM messages GROUP BY receiver
"""

_HOPPING_ENTRIES = """
events AS (SELECT *, ts_ms AS t FROM messages WHERE ts_ms >= 0),
timed AS (
  SELECT *, max(t) OVER (ORDER BY record_ts, log_partition, log_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_t
  FROM events
),
entries AS (
  SELECT timed.*, (t // 86400000 - k) * 86400000 AS ws, (t // 86400000 - k) * 86400000 + 3 * 86400000 AS we
  FROM timed, (SELECT unnest(range(3)) AS k) ks
)"""

_HOPPING_SELECT = """
SELECT receiver, make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp(we * 1000)::TIMESTAMPTZ AS window_end,
       strftime(make_timestamp(ws * 1000), '%Y-%m-%dT%H:%M:%SZ') || '-' ||
         strftime(make_timestamp(we * 1000), '%Y-%m-%dT%H:%M:%SZ') || '-' || receiver AS window_key,
       count(*)::BIGINT AS message_count,
       list({'sender_time': ts_ms, 'inbox_time': inbox_ms, 'sender': sender, 'message': body}
            ORDER BY record_ts, log_partition, log_offset) AS messages
FROM entries WHERE_CLAUSE GROUP BY receiver, ws, we
"""

HOPPING_OPEN_SQL = _with(MESSAGES_CTE, _HOPPING_ENTRIES) + _HOPPING_SELECT.replace("WHERE_CLAUSE", "")
HOPPING_ZERO_GRACE_SQL = _with(MESSAGES_CTE, _HOPPING_ENTRIES) + _HOPPING_SELECT.replace(
    "WHERE_CLAUSE", "WHERE we > stream_t"
)

LATE_WINDOW_DROPS_SQL = _with(MESSAGES_CTE, _HOPPING_ENTRIES) + """,
per_message AS (
  SELECT receiver, log_partition, log_offset, count(*) FILTER (WHERE we <= stream_t) AS rejected
  FROM entries GROUP BY ALL
)
SELECT receiver, sum(rejected)::BIGINT AS rejected_entries,
       count(*) FILTER (WHERE rejected = 3)::BIGINT AS lost_messages
FROM per_message GROUP BY receiver HAVING sum(rejected) > 0
"""

REPLAY_LOG_SQL = """
WITH r AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM message_log)
SELECT row_number() OVER (ORDER BY record_ts, log_partition, log_offset)::BIGINT AS seq,
       log_partition, log_offset, record_ts, record_key, payload
FROM r
"""

DECODED_USERS_SQL = _with(USERS_CTE) + """
SELECT d.log_partition, d.log_offset, d.user_key, d.ok, d.is_delete,
       c.first_name, c.last_name
FROM user_decoded d LEFT JOIN user_changes c USING (log_partition, log_offset)
"""

LATEST_USERS_SQL = _with(USERS_CTE) + """,
last_change AS (
  SELECT user_key, arg_max(c, (record_ts, log_partition, log_offset)) AS c
  FROM user_changes c GROUP BY user_key
)
SELECT user_key, c.first_name, c.last_name, c.record_ts AS updated_at
FROM last_change WHERE NOT c.is_delete
"""

COMPACT_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM user_changelog),
w AS (SELECT user_key, arg_max(r, (record_ts, log_partition, log_offset)) AS r FROM r GROUP BY user_key)
SELECT user_key, r.log_partition, r.log_offset, r.record_ts, r.payload
FROM w WHERE r.payload IS NOT NULL
"""

USER_VERSIONS_SQL = _with(USERS_CTE) + """,
ordered AS (
  SELECT *, lag(is_delete) OVER w AS p_del, lag(first_name) OVER w AS p_first,
         lag(last_name) OVER w AS p_last, row_number() OVER w AS rn
  FROM user_changes WINDOW w AS (PARTITION BY user_key ORDER BY record_ts, log_partition, log_offset)
),
flagged AS (
  SELECT *, (NOT is_delete AND (rn = 1 OR p_del OR p_first IS DISTINCT FROM first_name
                                OR p_last IS DISTINCT FROM last_name)) AS is_start
  FROM ordered
),
bounds AS (
  SELECT *, lead(record_ts) OVER (PARTITION BY user_key ORDER BY record_ts, log_partition, log_offset)
              AS next_ts,
         sum(is_start::INTEGER) OVER (PARTITION BY user_key ORDER BY record_ts, log_partition, log_offset)
              AS vno
  FROM flagged WHERE is_start OR is_delete
)
SELECT user_key, vno::INTEGER AS version_no, first_name, last_name, record_ts AS valid_from,
       next_ts AS valid_to, next_ts IS NULL AS is_current
FROM bounds WHERE is_start
"""

LOOKALIKE_KEYS_SQL = """
WITH k AS (SELECT DISTINCT user_key FROM user_changelog WHERE user_key IS NOT NULL),
n AS (SELECT user_key, lower(regexp_replace(user_key, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))
        AS norm_key FROM k),
g AS (SELECT norm_key, count(*) AS group_size FROM n GROUP BY norm_key HAVING count(*) > 1)
SELECT norm_key, user_key, group_size::BIGINT AS group_size FROM n JOIN g USING (norm_key)
"""

_IN_FORCE = _with(MESSAGES_CTE, USERS_CTE) + """,
candidates AS (
  SELECT m.log_partition, m.log_offset, m.receiver, m.body,
         arg_max(c, (c.record_ts, c.log_partition, c.log_offset)) AS c
  FROM messages m LEFT JOIN user_changes c
    ON c.user_key = m.receiver AND c.record_ts <= m.record_ts
  GROUP BY m.log_partition, m.log_offset, m.receiver, m.body
)"""

GREETINGS_AS_OF_SQL = _IN_FORCE + """
SELECT log_partition, log_offset, receiver,
       replace(body, '<user>', c.first_name || ' ' || c.last_name) AS text
FROM candidates WHERE c.user_key IS NOT NULL AND NOT c.is_delete
"""

GREETING_MISSES_SQL = _IN_FORCE + """
SELECT log_partition, log_offset, receiver,
       CASE WHEN c.user_key IS NULL THEN 'no_user' ELSE 'deleted' END AS reason
FROM candidates WHERE c.user_key IS NULL OR c.is_delete
"""

GREETINGS_CURRENT_SQL = _with(MESSAGES_CTE, USERS_CTE) + """,
last_change AS (
  SELECT user_key, arg_max(c, (record_ts, log_partition, log_offset)) AS c
  FROM user_changes c GROUP BY user_key
)
SELECT m.log_partition, m.log_offset, m.record_key, m.receiver,
       replace(m.body, '<user>', l.c.first_name || ' ' || l.c.last_name) AS text
FROM messages m JOIN last_change l ON l.user_key = m.receiver AND NOT l.c.is_delete
"""

INBOX_LOOKUPS_SQL = _with(MESSAGES_CTE) + """,
hits AS (
  SELECT r.request_id, r.user_key, count(m.log_offset)::BIGINT AS inbox_size,
         arg_max(m.sender, (m.record_ts, m.log_partition, m.log_offset)) AS last_sender,
         arg_max(m.body, (m.record_ts, m.log_partition, m.log_offset)) AS last_message
  FROM lookup_requests r LEFT JOIN messages m
    ON m.receiver = r.user_key AND r.user_key <> '' AND m.record_ts <= r.requested_at
  GROUP BY r.request_id, r.user_key
)
SELECT request_id, user_key, inbox_size > 0 AS found, inbox_size, last_sender, last_message FROM hits
"""

DECODED_TRADES_SQL = _with(TRADES_CTE) + """
SELECT d.log_partition, d.log_offset, d.source_file, d.line_no, d.ok, t.trade_time, t.buyer,
       t.seller, t.stock, t.number, d.trade_day
FROM trade_decoded d LEFT JOIN trades t USING (log_partition, log_offset)
"""

DAILY_SELLER_COUNTS_SQL = _with(TRADES_CTE) + """
SELECT seller, trade_day, count(*)::BIGINT AS sales FROM trades GROUP BY seller, trade_day
"""

_RANKED_SALES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller, trade_day
                               ORDER BY record_ts, log_partition, log_offset) AS sale_no
  FROM trades
)"""

QUOTA_ALERTS_SQL = _with(TRADES_CTE, _RANKED_SALES) + """
SELECT log_partition, log_offset, seller AS user, trade_day, sale_no::BIGINT AS sale_no,
       'sell' AS operation, 'nonvoluntary-operation' AS type
FROM ranked WHERE sale_no > 2
"""

TRADE_EVENTS_SQL = _with(TRADES_CTE, _RANKED_SALES) + """
SELECT log_partition, log_offset, 0 AS position, 'legs' AS route, buyer AS event_key,
       'business-transaction' AS type, 'buy' AS side, stock, number, NULL AS operation FROM ranked
UNION ALL
SELECT log_partition, log_offset, 1, 'legs', seller, 'business-transaction', 'sell', stock, number, NULL
FROM ranked
UNION ALL
SELECT log_partition, log_offset, 2, 'alerts', seller, 'nonvoluntary-operation', NULL, NULL, NULL, 'sell'
FROM ranked WHERE sale_no > 2
"""

TRADE_LEGS_SQL = _with(TRADES_CTE) + """
SELECT log_partition, log_offset, 0 AS position, buyer AS leg_key, 'buy' AS type, buyer AS user,
       stock, number FROM trades
UNION ALL
SELECT log_partition, log_offset, 1, seller, 'sell', seller, stock, number FROM trades
"""

QUOTA_BREACH_SUMMARY_SQL = _with(TRADES_CTE) + """,
d AS (SELECT seller, trade_day, count(*) AS n FROM trades GROUP BY ALL)
SELECT trade_day, count(*)::BIGINT AS sellers, count(*) FILTER (WHERE n > 2)::BIGINT AS breaching_sellers,
       sum(greatest(n - 2, 0))::BIGINT AS alerts
FROM d GROUP BY trade_day
"""

LEGS_PER_USER_SQL = _with(TRADES_CTE) + """,
legs AS (SELECT buyer AS u, 1 AS b, 0 AS s FROM trades UNION ALL SELECT seller, 0, 1 FROM trades)
SELECT u AS user, sum(b)::BIGINT AS buy_legs, sum(s)::BIGINT AS sell_legs, count(*)::BIGINT AS legs
FROM legs GROUP BY u
"""

USER_STOCK_POSITIONS_SQL = _with(TRADES_CTE) + """,
legs AS (SELECT buyer AS u, stock, number AS b, 0 AS s FROM trades
         UNION ALL SELECT seller, stock, 0, number FROM trades)
SELECT u AS user, stock, sum(b)::BIGINT AS bought, sum(s)::BIGINT AS sold,
       (sum(b) - sum(s))::BIGINT AS net, count(*)::BIGINT AS legs
FROM legs GROUP BY u, stock
"""

STOCK_DAILY_VOLUME_SQL = _with(TRADES_CTE) + """
SELECT stock, trade_day, count(*)::BIGINT AS trades, sum(number)::BIGINT AS shares,
       count(DISTINCT buyer)::BIGINT AS buyers, count(DISTINCT seller)::BIGINT AS sellers
FROM trades GROUP BY stock, trade_day
"""

RELOADED_FILES_SQL = """
WITH r AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM trade_log),
l AS (SELECT source_file, line_no, count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT source_file, max(n) AS loads, count(*) AS lines FROM l GROUP BY source_file),
s AS (SELECT source_file, count(*) AS records, min(record_ts) AS first_ts, max(record_ts) AS last_ts
      FROM r GROUP BY source_file)
SELECT source_file, loads::BIGINT AS loads, lines::BIGINT AS lines, records::BIGINT AS records,
       first_ts, last_ts
FROM f JOIN s USING (source_file) WHERE loads >= 2
"""

SELLER_TRANSACTION_LOG_TOTALS_SQL = _with(TRADES_CTE) + """
SELECT seller, count(*)::BIGINT AS total FROM trades GROUP BY seller
"""

USER_ACTIVITY_SQL = _with(MESSAGES_CTE, TRADES_CTE) + """,
acts AS (
  SELECT sender AS k, 1 AS sent, 0 AS received, 0 AS bought, 0 AS sold FROM messages
  UNION ALL SELECT receiver, 0, 1, 0, 0 FROM messages
  UNION ALL SELECT buyer, 0, 0, 1, 0 FROM trades
  UNION ALL SELECT seller, 0, 0, 0, 1 FROM trades
)
SELECT k AS user_key, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
       sum(bought)::BIGINT AS bought, sum(sold)::BIGINT AS sold
FROM acts WHERE k IS NOT NULL AND k <> '' GROUP BY k
"""

DECODED_STEPS_SQL = _with(STEPS_CTE) + """
SELECT d.log_partition, d.log_offset, d.ok, s.process_id, s.ord
FROM step_decoded d LEFT JOIN steps s USING (log_partition, log_offset)
"""

_STEP_RUNS = """
valid AS (SELECT * FROM steps WHERE ord IS NOT NULL AND process_id IS NOT NULL),
gapped AS (
  SELECT *, CASE WHEN epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > TTL_US THEN 1 ELSE 0 END
              AS brk
  FROM valid WINDOW w AS (PARTITION BY process_id ORDER BY record_ts, log_partition, log_offset)
),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY process_id ORDER BY record_ts, log_partition, log_offset) AS run
  FROM gapped
),
posed AS (
  SELECT *, row_number() OVER (PARTITION BY process_id, run ORDER BY record_ts, log_partition, log_offset) - 1
              AS pos,
         count(*) OVER (PARTITION BY process_id, run) AS run_size,
         max(run) OVER (PARTITION BY process_id) AS last_run
  FROM runs
),
grouped AS (
  SELECT *, pos // 3 AS grp,
         CASE WHEN pos // 3 < run_size // 3 THEN 'emitted'
              WHEN run < last_run THEN 'discarded' ELSE 'buffered' END AS status
  FROM posed
),
emitted AS (
  SELECT *, (row_number() OVER (PARTITION BY process_id, run, grp
                               ORDER BY ord, record_ts, log_partition, log_offset) - 1)::INTEGER AS rank,
         max(record_ts) OVER (PARTITION BY process_id, run, grp) AS emitted_at
  FROM grouped WHERE status = 'emitted'
)"""

STEP_REORDER_SQL = _with(STEPS_CTE, _STEP_RUNS.replace("TTL_US", "30000000")) + """
SELECT log_partition, log_offset, process_id, ord, emitted_at, rank FROM emitted
"""

STEP_LEFTOVERS_SQL = _with(STEPS_CTE, _STEP_RUNS.replace("TTL_US", "30000000")) + """
SELECT log_partition, log_offset, process_id, ord, status FROM grouped WHERE status <> 'emitted'
"""

REORDER_NO_EXPIRY_SQL = _with(STEPS_CTE, _STEP_RUNS.replace("TTL_US", "9000000000000000000")) + """
SELECT log_partition, log_offset, process_id, ord, true AS emitted, emitted_at, rank FROM emitted
UNION ALL
SELECT log_partition, log_offset, process_id, ord, false, NULL, NULL FROM grouped WHERE status <> 'emitted'
"""

STEP_GAPS_SQL = _with(STEPS_CTE) + """
SELECT process_id, count(*)::BIGINT AS steps, count(DISTINCT ord)::BIGINT AS distinct_ords,
       min(ord) AS min_ord, max(ord) AS max_ord,
       (max(ord)::BIGINT - min(ord) + 1 - count(DISTINCT ord))::BIGINT AS missing,
       (count(*) - count(DISTINCT ord))::BIGINT AS repeated
FROM steps WHERE ord IS NOT NULL AND process_id IS NOT NULL GROUP BY process_id
"""

QUARANTINE_UNDECODABLE_SQL = _with(MESSAGES_CTE, USERS_CTE, STEPS_CTE) + """
SELECT 'message_log' AS source, log_partition, log_offset, payload AS raw, 'decode' AS stage
FROM msg_decoded WHERE NOT ok
UNION ALL
SELECT 'user_changelog', log_partition, log_offset, payload, 'decode' FROM user_decoded WHERE NOT ok
UNION ALL
SELECT 'step_log', log_partition, log_offset, payload, 'decode' FROM step_decoded WHERE NOT ok
"""

QUARANTINE_UNPROCESSABLE_SQL = _with(TRADES_CTE, STEPS_CTE) + """
SELECT 'trade_log' AS source, log_partition, log_offset, payload AS raw, 'process' AS stage
FROM trade_decoded WHERE NOT ok
UNION ALL
SELECT 'step_log', d.log_partition, d.log_offset, d.payload, 'process'
FROM step_decoded d JOIN steps s USING (log_partition, log_offset)
WHERE s.ord IS NULL OR s.process_id IS NULL
"""

WORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM line_log),
s AS (SELECT *, """ + _split("payload", " ") + """ AS w FROM r)
SELECT log_partition, log_offset, unnest(range(len(w)))::INTEGER AS position, record_key,
       unnest(w) AS word
FROM s
"""


def _duplicate_report(table: str) -> str:
    other = {
        "message_log": "record_ts, record_key, payload",
        "user_changelog": "record_ts, user_key, payload",
        "trade_log": "record_ts, source_file, line_no, payload",
        "step_log": "record_ts, payload",
        "line_log": "record_ts, record_key, payload",
    }[table]
    return f"""
SELECT '{table}' AS source, sum(n)::BIGINT AS rows, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated,
       count(*) FILTER (WHERE v > 1)::BIGINT AS conflicting
FROM (SELECT log_partition, log_offset, count(*) AS n,
             count(DISTINCT ROW({other})) AS v
      FROM {table} GROUP BY log_partition, log_offset)
"""


FALSE_QUOTA_ALERTS_SQL = _with(TRADES_CTE) + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                               ORDER BY record_ts DESC, log_partition DESC, log_offset DESC) AS newest
  FROM trade_decoded
),
days AS (
  SELECT f[3] AS seller, trade_day, greatest(count(*) - 2, 0) AS raised,
         greatest(count(*) FILTER (newest = 1) - 2, 0) AS due
  FROM numbered WHERE ok AND trade_day IS NOT NULL GROUP BY ALL
)
SELECT seller, trade_day, raised::BIGINT AS raised, due::BIGINT AS due, (raised - due)::BIGINT AS surplus
FROM days WHERE raised > due
"""

WEEKLY_REFRESH_SQL = _with(MESSAGES_CTE, USERS_CTE, TRADES_CTE) + """,
every AS (
  SELECT 'message_log' AS source, record_ts, ok FROM msg_decoded
  UNION ALL SELECT 'user_changelog', record_ts, ok FROM user_decoded
  UNION ALL SELECT 'trade_log', record_ts, ok FROM trade_decoded
),
weeks AS (SELECT DISTINCT date_trunc('week', record_ts)::DATE AS w FROM every),
held AS (
  SELECT user_key, record_ts, log_partition, log_offset, is_delete,
         lead(record_ts) OVER (PARTITION BY user_key ORDER BY record_ts, log_partition, log_offset) AS next_ts
  FROM user_changes
),
sides AS (SELECT record_ts, buyer AS u, stock FROM trades UNION ALL SELECT record_ts, seller, stock FROM trades),
sizes AS (
  SELECT w, 'message_log' AS source, count(DISTINCT receiver) AS n
  FROM weeks JOIN messages ON record_ts < w + INTERVAL 7 DAY GROUP BY w
  UNION ALL
  SELECT w, 'user_changelog', count(*) FILTER (NOT is_delete AND (next_ts IS NULL OR next_ts >= w + INTERVAL 7 DAY))
  FROM weeks JOIN held ON record_ts < w + INTERVAL 7 DAY GROUP BY w
  UNION ALL
  SELECT w, 'trade_log', count(DISTINCT (u, stock)) FROM weeks JOIN sides ON record_ts < w + INTERVAL 7 DAY GROUP BY w
)
SELECT date_trunc('week', record_ts)::DATE AS week_start, e.source, count(*)::BIGINT AS records,
       count(*) FILTER (ok)::BIGINT AS accepted, any_value(coalesce(n, 0))::BIGINT AS table_rows
FROM every e LEFT JOIN sizes s ON s.source = e.source AND s.w = date_trunc('week', record_ts)::DATE
GROUP BY ALL
"""

WORD_FLOW_SQL = """
WITH lines AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM line_log),
cut AS (
  SELECT record_ts::DATE AS d, payload, regexp_replace(payload, ' +$', '') AS t FROM lines
)
SELECT d AS arrival_day, count(*)::BIGINT AS lines,
       sum(CASE WHEN t = '' AND payload <> '' THEN 0 ELSE len(string_split(t, ' ')) END)::BIGINT AS words
FROM cut GROUP BY d
"""

EXPORT_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    _duplicate_report(t) for t in ["message_log", "user_changelog", "trade_log", "step_log", "line_log"]
)

REPAIRED_TRADES_SQL = _with(TRADES_CTE) + f""",
lines AS (
  SELECT *, CASE WHEN contains(payload, ',') THEN payload ELSE replace(payload, ';', ',') END AS line
  FROM trade_decoded WHERE NOT ok
),
cut AS (SELECT * EXCLUDE (f), {_split('line', ',')} AS f FROM lines),
numbers AS (
  SELECT *, regexp_replace(trim(f[5], ' ' || chr(9) || chr(10) || chr(13)), '\\.0+$', '') AS n FROM cut
),
fixed AS (
  SELECT *, CASE WHEN len(f) >= 5 AND regexp_full_match(n, {_INT}) THEN TRY_CAST(n AS INTEGER) END AS number FROM numbers
)
SELECT log_partition, log_offset, source_file, line_no, trade_day, number IS NOT NULL AS repaired,
       CASE WHEN number IS NOT NULL THEN f[2] END AS buyer, CASE WHEN number IS NOT NULL THEN f[3] END AS seller,
       CASE WHEN number IS NOT NULL THEN f[4] END AS stock, number
FROM fixed
"""

TRADE_REGISTER_SQL = _with(TRADES_CTE, USERS_CTE) + """,
named AS (
  SELECT t.log_partition, t.log_offset, s.side,
         arg_max(c, (c.record_ts, c.log_partition, c.log_offset)) AS c
  FROM trades t CROSS JOIN (VALUES ('buyer'), ('seller')) s(side)
  JOIN user_changes c ON c.user_key = CASE s.side WHEN 'buyer' THEN t.buyer ELSE t.seller END AND c.record_ts <= t.record_ts
  GROUP BY ALL
)
SELECT t.log_partition, t.log_offset, t.trade_day, t.buyer, b.c.first_name || ' ' || b.c.last_name AS buyer_name,
       t.seller, s.c.first_name || ' ' || s.c.last_name AS seller_name, t.stock, t.number
FROM trades t
LEFT JOIN named b ON (b.log_partition, b.log_offset, b.side) = (t.log_partition, t.log_offset, 'buyer')
LEFT JOIN named s ON (s.log_partition, s.log_offset, s.side) = (t.log_partition, t.log_offset, 'seller')
"""

ROUND_TRIPS_SQL = _with(TRADES_CTE) + """,
sales AS (
  SELECT trade_day, stock, seller, buyer, count(*)::BIGINT AS n, sum(number)::BIGINT AS shares
  FROM trades WHERE trade_day IS NOT NULL AND seller <> '' AND buyer <> '' GROUP BY ALL
)
SELECT a.trade_day, a.stock, a.seller AS user_a, b.seller AS user_b,
       a.n AS a_sales, a.shares AS a_shares, b.n AS b_sales, b.shares AS b_shares
FROM sales a JOIN sales b ON a.trade_day = b.trade_day AND a.stock = b.stock AND a.seller = b.buyer AND a.buyer = b.seller
WHERE a.seller < b.seller
"""

ARCHIVE_WITHOUT_DELETED_USERS_SQL = _with(MESSAGES_CTE, USERS_CTE) + """,
erased AS (
  SELECT user_key FROM user_changes GROUP BY user_key
  HAVING arg_max(is_delete, (record_ts, log_partition, log_offset))
)
SELECT log_partition, log_offset, record_ts, ts_ms, sender, receiver, body FROM messages
WHERE sender NOT IN (FROM erased) AND receiver NOT IN (FROM erased)
"""
