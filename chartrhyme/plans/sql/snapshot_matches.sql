-- Every accepted snapshot, with its best window if it has one.
WITH best AS (
  SELECT * FROM snapshot_scores
  QUALIFY row_number() OVER (
    PARTITION BY symb, age ORDER BY round(similarity, 12) DESC, start_idx
  ) = 1
)
SELECT q.*, start_idx, start_label, end_label, similarity, w.labels AS hist_labels,
  w.prices AS hist_prices, w.next_price
FROM accepted_snapshots q
LEFT JOIN best USING (symb, age)
LEFT JOIN history_windows w USING (symb, start_idx)
