SELECT symb, (b.idx - w.start_idx - 58)::INT AS bars_ahead, b.ts, b.price,
  b.price / w.prices[59] AS growth, growth * q.prices[59] AS projected_price
FROM best_match
JOIN bar_windows w USING (symb, start_idx)
JOIN bar_windows q USING (symb)
JOIN clean_bars b USING (symb)
WHERE q.bars_after = 0 AND bars_ahead BETWEEN 1 AND 10 AND b.idx < q.start_idx
