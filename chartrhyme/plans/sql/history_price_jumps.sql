SELECT b.symb, b.label, b.price, a.label AS previous_label, a.price AS previous_price,
  b.price / nullif(a.price, 0) AS growth
FROM history_load a JOIN history_load b ON b.symb = a.symb AND b.bar_idx = a.bar_idx + 1
WHERE b.price <> a.price AND abs(b.price - a.price) >= 0.1 * abs(a.price)
