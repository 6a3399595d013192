WITH asked AS (
  SELECT tick_id, symb, ts, price, horizon_seconds, ts + to_seconds(horizon_seconds) AS due
  FROM (SELECT *, unnest([60, 300]) AS horizon_seconds FROM clean_ticks)
    JOIN trading_sessions ON ts::DATE = session_date
  WHERE ts >= open_ts AND due < close_ts
), instants AS (
  SELECT symb, ts AS later_ts, arg_max(price, tick_id) AS later_price
  FROM clean_ticks GROUP BY symb, ts
)
SELECT asked.* EXCLUDE (due), later_ts, later_price, later_price / price - 1 AS markout
FROM asked ASOF JOIN instants ON asked.symb = instants.symb AND due >= later_ts
