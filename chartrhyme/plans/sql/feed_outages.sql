WITH receipts AS (
  SELECT session_date, symb, received_at FROM ticks
    JOIN trading_sessions ON received_at::DATE = session_date
  WHERE symb IS NOT NULL AND received_at >= open_ts AND received_at < close_ts
), sizes AS (
  SELECT session_date, count(DISTINCT symb) AS session_symbols FROM receipts GROUP BY session_date
), pauses AS (
  SELECT session_date, received_at AS resumed,
    lag(received_at) OVER (PARTITION BY session_date, symb ORDER BY received_at) AS paused
  FROM receipts QUALIFY resumed > paused + INTERVAL 600 SECOND
), moments AS (
  SELECT session_date, paused AS moment FROM pauses UNION SELECT session_date, resumed FROM pauses
), counted AS (
  SELECT session_date, session_symbols, moment,
    count(*) FILTER (paused <= moment AND moment < resumed) AS silent
  FROM moments JOIN pauses USING (session_date) JOIN sizes USING (session_date)
  GROUP BY ALL
), ended AS (
  SELECT *, min(moment) FILTER (2 * silent < session_symbols)
    OVER (PARTITION BY session_date ORDER BY moment DESC) AS outage_until
  FROM counted QUALIFY 2 * silent >= session_symbols
)
SELECT session_date, min(moment) AS outage_from, outage_until,
  (epoch_us(outage_until) - epoch_us(outage_from)) / 1e6 AS outage_seconds,
  max(silent) AS silent_symbols, session_symbols
FROM ended GROUP BY session_date, outage_until, session_symbols
