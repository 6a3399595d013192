SELECT symb, name, unnest(labels) AS rt_date, unnest(prices) AS rt_price,
  unnest(hist_labels) AS hist_date, unnest(hist_prices) AS hist_price,
  (SELECT max(last_label) FROM accepted_snapshots) AS version, similarity
FROM snapshot_matches LEFT JOIN symbol_names_load USING (symb)
WHERE age = 1 AND similarity IS NOT NULL
