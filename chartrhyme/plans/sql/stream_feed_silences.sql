SELECT symb, lag(received_at) OVER (PARTITION BY symb ORDER BY received_at) AS silent_from,
  received_at AS silent_until,
  (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM ticks
WHERE symb IS NOT NULL
QUALIFY silent_seconds > 600 AND silent_from::DATE = silent_until::DATE
