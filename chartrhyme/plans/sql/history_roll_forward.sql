WITH live AS (SELECT symb, label, arg_min(price, age) AS price FROM snapshot_bars GROUP BY ALL)
SELECT symb, label, coalesce(live.price, old.price) AS price,
  CASE
    WHEN old.price IS NULL THEN 'inserted'
    WHEN live.price <> old.price THEN 'updated'
    ELSE 'unchanged'
  END AS origin
FROM history_load old FULL JOIN live USING (symb, label)
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY label DESC) <= 629
