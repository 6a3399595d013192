SELECT symb, date_trunc('minute', ts) AS bar_ts, last(price ORDER BY ts, tick_id) AS price,
  max(price) AS high_price, min(price) AS low_price, sum(coalesce(volume, 0))::BIGINT AS volume,
  count(*) AS tick_count
FROM clean_ticks
WHERE received_at <= ts + INTERVAL 10 MINUTE
GROUP BY symb, bar_ts
