WITH slots AS (
  SELECT symb, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, arg_max(price, ts) AS price
  FROM clean_bars
  GROUP BY ALL
),
moves AS (
  SELECT s.symb, s.slot, s.price / earlier.price - 1 AS move
  FROM slots s
  JOIN slots earlier ON earlier.symb = s.symb AND earlier.slot = s.slot - INTERVAL 5 MINUTE
),
lags AS (
  SELECT DISTINCT a.symb AS symb_a, b.symb AS symb_b, unnest(range(-15, 20, 5))::INT AS lag_minutes
  FROM list_members a JOIN list_members b ON a.list_id = b.list_id AND a.symb < b.symb
)
SELECT symb_a, symb_b, lag_minutes, count(*) AS slot_count, corr(a.move, b.move) AS correlation
FROM lags
JOIN moves a ON a.symb = symb_a
JOIN moves b ON b.symb = symb_b AND b.slot = a.slot + to_minutes(lag_minutes)
GROUP BY symb_a, symb_b, lag_minutes
HAVING slot_count >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
QUALIFY row_number() OVER (
  PARTITION BY symb_a, symb_b ORDER BY round(correlation, 12) DESC, lag_minutes
) = 1
