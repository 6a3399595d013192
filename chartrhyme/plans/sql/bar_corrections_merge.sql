WITH deciding AS (
  SELECT * FROM bar_corrections
  WHERE symb IS NOT NULL AND ts IS NOT NULL
    AND (change_kind = 'delete' OR (change_kind = 'upsert' AND price > 0 AND isfinite(price)))
  QUALIFY row_number() OVER (PARTITION BY symb, ts ORDER BY correction_id DESC) = 1
)
SELECT symb, ts, coalesce(c.price, b.price) AS price,
  if(change_kind IS NULL, b.volume, c.volume) AS volume,
  CASE WHEN change_kind IS NULL THEN 'loaded' WHEN b.idx IS NULL THEN 'inserted' ELSE 'updated' END
    AS origin
FROM clean_bars b FULL JOIN deciding c USING (symb, ts)
WHERE change_kind IS DISTINCT FROM 'delete'
