SELECT grain, symb, date_trunc(grain, ts) AS bar_ts,
  first(price ORDER BY ts, tick_id) AS open_price,
  max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts, tick_id) AS price,
  sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS tick_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM clean_ticks)
GROUP BY grain, symb, bar_ts
