WITH moves AS (
  SELECT symb, start_idx, start_ts, end_ts, bars_after, pos,
    prices[pos + 1] / prices[pos] - 1 AS move
  FROM (SELECT *, unnest(range(1, 59)) AS pos FROM bar_windows)
)
SELECT symb, w.start_idx, w.start_ts, w.end_ts, corr(q.move, w.move) AS similarity
FROM moves q JOIN moves w USING (symb, pos)
WHERE q.bars_after = 0 AND w.bars_after >= 59
GROUP BY symb, w.start_idx, w.start_ts, w.end_ts
HAVING min(q.move) < max(q.move) AND min(w.move) < max(w.move)
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, w.start_idx) = 1
