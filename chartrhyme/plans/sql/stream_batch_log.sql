WITH versioned AS (
  SELECT *, verdict = 'accepted' AS ok,
    max(labels[59]) FILTER (verdict = 'accepted') OVER (PARTITION BY batch_start) AS version
  FROM message_objects
)
SELECT batch_start, count(DISTINCT (msg_partition, msg_offset)) AS message_count,
  count(*) FILTER (verdict = 'malformed') AS malformed_count,
  count(*) FILTER (ok) AS accepted_count,
  count(*) - malformed_count - accepted_count AS refused_count,
  count(DISTINCT symb) FILTER (ok) AS symbol_count, version,
  count(*) FILTER (ok AND labels[59] < version) AS stale_count
FROM versioned
GROUP BY batch_start, version
