SELECT symb, label, min(price) AS price,
  row_number() OVER (PARTITION BY symb ORDER BY label) - 1 AS bar_idx
FROM history_entries
GROUP BY symb, label
HAVING min(price) = max(price)
