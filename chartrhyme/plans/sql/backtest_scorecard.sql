WITH trials AS (
  SELECT *, ts::DATE AS trial_date,
    list_max(
      list_filter([-100, 0, 50, 70, 80, 90, 95], lambda pct: pct / 100 <= round(similarity, 12))
    ) AS band_pct
  FROM walk_forward_backtest
)
SELECT grouping(symb, trial_date, band_pct)::INT AS total_level, symb, trial_date, band_pct,
  count(*) AS trial_count, count(DISTINCT symb) AS symbol_count,
  count(*) FILTER (sign(forecast_growth - 1) = sign(actual_growth - 1)) AS hit_count,
  avg(abs(forecast_growth - actual_growth)) AS forecast_error,
  avg(abs(actual_growth - 1)) AS no_change_error
FROM trials
GROUP BY CUBE (symb, trial_date, band_pct)
HAVING count(*) > 0
