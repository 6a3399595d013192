WITH asked AS (
  SELECT request_id, symb, as_of, coalesce(rt_size, 59)::BIGINT AS n,
    coalesce(hist_size, 629)::BIGINT AS h,
    symb IS NOT NULL AND as_of IS NOT NULL AND n >= 2 AND h >= n AS is_valid
  FROM search_requests
),
known AS (
  SELECT request_id, n, h, list(ts ORDER BY ts) AS all_times, list(price ORDER BY ts) AS all_prices,
    count(*) - n AS earlier
  FROM asked JOIN clean_bars USING (symb)
  WHERE is_valid AND ts <= as_of
  GROUP BY request_id, n, h
  HAVING earlier >= n
),
starts AS (SELECT *, unnest(range(greatest(earlier - h, 0), earlier - n + 1)) AS idx FROM known),
slid AS (
  SELECT request_id, all_times[idx + 1] AS start_ts, all_times[idx + n] AS end_ts,
    all_prices[idx + 1:idx + n] AS prices
  FROM starts
),
q AS (SELECT *, $shape FROM (SELECT request_id, all_prices[earlier + 1:] AS prices FROM known)),
w AS (SELECT *, $shape FROM slid),
best AS (
  SELECT request_id, start_ts, end_ts, $similarity AS similarity
  FROM q JOIN w USING (request_id)
  WHERE q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY round(similarity, 12) DESC, start_ts
  ) = 1
)
SELECT request_id,
  CASE WHEN NOT is_valid THEN 'invalid' WHEN similarity IS NULL THEN 'no_match' ELSE 'matched' END
    AS status,
  start_ts, end_ts, similarity
FROM asked LEFT JOIN best USING (request_id)
