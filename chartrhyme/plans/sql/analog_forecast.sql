WITH RECURSIVE candidates AS (
  SELECT p.*, later.price / ending.price AS growth
  FROM similarity_profile p
  JOIN clean_bars ending ON ending.symb = p.symb AND ending.idx = start_idx + 58
  JOIN clean_bars later ON later.symb = p.symb AND later.idx = start_idx + 68
  WHERE similarity IS NOT NULL AND later.idx < later.bar_count - 59
),
$apart
SELECT symb, count(*)::INT AS analog_count, (count(*) FILTER (growth > 1))::INT AS up_count,
  min(growth) AS min_growth, list_reduce(list(growth ORDER BY match_rank), lambda a, b: a + b)
    / count(*) AS mean_growth,
  max(growth) AS max_growth, mean_growth * price AS forecast_price
FROM picks JOIN clean_bars USING (symb)
WHERE idx = bar_count - 1
GROUP BY symb, price
