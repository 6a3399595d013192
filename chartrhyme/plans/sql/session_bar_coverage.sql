WITH lifetimes AS (
  SELECT symb, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day FROM clean_bars GROUP BY symb
),
expected AS (
  SELECT * FROM lifetimes JOIN session_minutes ON session_date BETWEEN first_day AND last_day
),
marked AS (
  SELECT e.symb, session_date, minute_ts,
    coalesce(b.ts < minute_ts + INTERVAL 1 MINUTE, false) AS covered
  FROM expected e ASOF LEFT JOIN clean_bars b ON e.symb = b.symb AND minute_ts <= b.ts
),
stretches AS (
  SELECT *,
    count(*) FILTER (covered) OVER (PARTITION BY symb, session_date ORDER BY minute_ts) AS stretch
  FROM marked
),
gaps AS (
  SELECT *, count(*) FILTER (NOT covered) OVER (PARTITION BY symb, session_date, stretch) AS gap
  FROM stretches
)
SELECT symb, session_date, count(*) AS session_minutes,
  count(*) FILTER (covered) AS covered_minutes, max(gap) AS longest_gap
FROM gaps
GROUP BY symb, session_date
