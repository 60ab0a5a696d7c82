"""DuckDB statements of what the edit-trend jobs return, over the raw message table."""

from __future__ import annotations

EVENTS = r"""
SELECT message_id,
  try_cast(replace(replace(payload ->> '$.meta.dt', 'T', ' '), 'Z', '') AS TIMESTAMP) AS event_time,
  publish_time, payload ->> '$.type' AS type, payload ->> '$.log_type' AS log_type,
  payload ->> '$.server_name' AS server_name, payload ->> '$.title' AS title, payload ->> '$.title_url' AS title_url,
  try_cast(payload ->> '$.bot' AS BOOLEAN) AS bot, try_cast(payload ->> '$.id' AS BIGINT) AS rev_id
FROM edit_messages
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_type(payload, '$.meta.dt') = 'VARCHAR'
  AND regexp_matches(payload ->> '$.meta.dt', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$')
  AND try_cast(replace(replace(payload ->> '$.meta.dt', 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
"""

PARSE_EDIT_EVENTS = EVENTS

EDIT_EVENT_ROUTING = """
SELECT message_id,
  CASE WHEN payload ->> '$.type' = 'edit' THEN 'edit' ELSE 'upload' END AS event_type,
  CASE WHEN coalesce(try_cast(payload ->> '$.bot' AS BOOLEAN), false) THEN 'true' ELSE 'false' END AS is_bot,
  payload ->> '$.server_name' AS server_name, payload ->> '$.title_url' AS title_url
FROM edit_messages
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND (payload ->> '$.type' = 'edit' OR (payload ->> '$.type' = 'log' AND payload ->> '$.log_type' = 'upload'))
"""


WATERMARKED = f"""
SELECT *, max(event_time) OVER (ORDER BY publish_time, message_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_time
FROM ({EVENTS})
"""


def _windows(size: int, hop: int, where: str = "TRUE") -> str:
    return f"""
SELECT *, to_timestamp(ws) AS window_start, to_timestamp(ws + {size}) AS window_end
FROM (SELECT *, unnest(range(CAST((floor((epoch(event_time) - {size}) / {hop}) + 1) * {hop} AS BIGINT),
                             CAST(floor(epoch(event_time) / {hop}) * {hop} + 1 AS BIGINT), {hop})) AS ws
      FROM ({WATERMARKED}) WHERE {where})
"""


def _counted(size: int, hop: int, lateness: int, where: str = "TRUE") -> str:
    return f"""
SELECT * FROM ({_windows(size, hop, where)})
WHERE watermark_time IS NULL OR watermark_time < window_end + INTERVAL {lateness} SECOND
"""


TRENDING_DOMAINS = f"""
SELECT coalesce(server_name, 'unknown') AS server_name, window_start, window_end, count(*) AS edit_count,
  date_trunc('second', get_current_timestamp()) AS processing_time
FROM ({_counted(60, 60, 10)}) GROUP BY 1, 2, 3
"""

VIRAL_ARTICLES = f"""
SELECT coalesce(title_url, 'unknown') AS title_url, window_start, window_end, count(*) AS edit_count,
  date_trunc('second', get_current_timestamp()) AS processing_time
FROM ({_counted(300, 60, 0, "type = 'edit'")}) GROUP BY 1, 2, 3
"""

LATE_EDIT_DROPS = f"""
SELECT message_id, publish_time, coalesce(server_name, 'unknown') AS server_name, event_time, window_start, watermark_time
FROM ({_windows(60, 60)}) WHERE watermark_time >= window_end + INTERVAL 10 SECOND
"""

BOT_RATIO = f"""
SELECT window_start, window_end, count(*) FILTER (WHERE NOT coalesce(bot, false)) AS human_edits,
  count(*) FILTER (WHERE coalesce(bot, false)) AS bot_edits,
  CASE WHEN count(*) FILTER (WHERE coalesce(bot, false)) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE NOT coalesce(bot, false)) / count(*) FILTER (WHERE coalesce(bot, false)) END
    AS human_to_bot_ratio
FROM ({_counted(60, 60, 10, "type = 'edit'")}) GROUP BY 1, 2
"""

TOP_HUMAN_DOMAINS = f"""
WITH c AS (
  SELECT window_start, window_end, coalesce(server_name, 'unknown') AS server_name, count(*) AS edit_count
  FROM ({_counted(60, 60, 10, "type = 'edit' AND NOT coalesce(bot, false)")}) GROUP BY 1, 2, 3
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, server_name, edit_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY edit_count DESC, server_name COLLATE "C" ASC) AS rank FROM c
) WHERE rank <= 5
"""

EDIT_TRENDS_JOB = f"""
SELECT 'domain' AS branch, server_name AS entity, window_start, window_end, edit_count FROM ({TRENDING_DOMAINS})
UNION ALL
SELECT 'article', title_url, window_start, window_end, edit_count FROM ({VIRAL_ARTICLES})
"""

DOMAIN_COUNT_AUDIT = f"""
WITH full_counts AS (
  SELECT coalesce(server_name, 'unknown') AS server_name, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute, count(DISTINCT message_id) AS n
  FROM ({EVENTS}) GROUP BY 1, 2
)
SELECT f.server_name, to_timestamp(epoch(minute)) AS window_start, n AS full_count, coalesce(edit_count, 0) AS streamed_count,
  n - coalesce(edit_count, 0) AS difference
FROM full_counts f LEFT JOIN ({TRENDING_DOMAINS}) t ON t.server_name = f.server_name AND epoch(t.window_start) = epoch(minute)
"""
