SELECT own.tick_id, own.symb, own.ts, own.price, count(*) AS tick_count,
  sum(greatest(other.volume, 0))::BIGINT AS traded_volume,
  sum(other.price * greatest(other.volume, 0)) / nullif(traded_volume, 0) AS vwap
FROM clean_ticks own JOIN clean_ticks other
  ON other.symb = own.symb AND other.ts > own.ts - INTERVAL 5 MINUTE AND other.ts <= own.ts
GROUP BY own.tick_id, own.symb, own.ts, own.price
