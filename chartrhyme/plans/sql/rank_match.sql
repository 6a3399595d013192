-- `steps` are twice the mean ranks, so that they are whole numbers.
WITH ranked AS (
  SELECT symb, start_idx, start_ts, end_ts, bars_after,
    list_transform(prices, lambda p:
      1.0::DOUBLE + len(list_filter(prices, lambda o: o < p))
        + len(list_filter(prices, lambda o: o <= p))
    ) AS steps
  FROM bar_windows WHERE span > 0
),
shaped AS (
  SELECT *, list_sum(steps) AS total,
    sqrt(59 * list_dot_product(steps, steps) - total * total) AS norm
  FROM ranked
)
SELECT symb, w.start_idx, w.start_ts, w.end_ts, $similarity AS similarity
FROM shaped q JOIN shaped w USING (symb)
WHERE q.bars_after = 0 AND w.bars_after >= 59
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, w.start_idx) = 1
