SELECT symb, label, old.price AS hist_price, count(*) AS snapshot_count,
  count(*) FILTER (live.price <> old.price) AS differing_count,
  min(live.price) FILTER (live.price <> old.price) AS min_live_price,
  max(live.price) FILTER (live.price <> old.price) AS max_live_price
FROM snapshot_bars live JOIN history_load old USING (symb, label)
GROUP BY symb, label, old.price
HAVING differing_count > 0
