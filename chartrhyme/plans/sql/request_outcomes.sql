WITH priced AS (
  SELECT request_id, asked.symb, as_of, max(ts) AS last_ts, arg_max(price, ts) AS last_price
  FROM search_requests asked LEFT JOIN clean_bars bar ON bar.symb = asked.symb AND ts <= as_of
  GROUP BY ALL
), settled AS (
  SELECT request_id, min(ts) AS outcome_ts, arg_min(price, ts) AS outcome_price
  FROM search_requests JOIN clean_bars USING (symb)
  WHERE ts BETWEEN as_of + INTERVAL 10 MINUTE AND as_of + INTERVAL 40 MINUTE
  GROUP BY request_id
)
SELECT priced.*, (epoch_us(as_of) - epoch_us(last_ts)) / 1e6 AS age_seconds,
  outcome_ts, outcome_price, outcome_price / last_price - 1 AS outcome_return
FROM priced LEFT JOIN settled USING (request_id)
