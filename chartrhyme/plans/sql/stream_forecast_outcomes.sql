WITH shown AS (
  SELECT symb, batch_start, unnest(labels) AS label, unnest(prices) AS price FROM batch_matches
)
SELECT m.symb, m.batch_start, m.last_label,
  sign(m.next_price - m.hist_prices[59])::INT AS forecast_sign,
  shown.label AS outcome_label, sign(shown.price - m.prices[59])::INT AS actual_sign
FROM batch_matches m
LEFT JOIN shown
  ON shown.symb = m.symb AND shown.batch_start > m.batch_start AND shown.label > m.last_label
WHERE m.next_price IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY m.symb, m.batch_start ORDER BY shown.batch_start, shown.label
) = 1
