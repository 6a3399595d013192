WITH starts AS (SELECT symb, min(ts) AS first_ts FROM clean_bars GROUP BY symb),
axis AS (
  SELECT symb, minute_ts FROM starts JOIN session_minutes ON minute_ts >= first_ts
  WHERE minute_ts <= (SELECT max(ts) FROM clean_bars)
)
SELECT axis.symb, minute_ts AS ts, price, b.ts AS source_ts, b.ts <> minute_ts AS is_filled
FROM axis ASOF JOIN clean_bars b ON axis.symb = b.symb AND minute_ts >= b.ts
