-- The verdict on each of the `entries`.
SELECT id.*, time_bucket(INTERVAL 300 SECOND, id.arrived_at) AS batch_start,
  coalesce(entries.object_pos, -1) AS object_pos, symb,
  list_transform(list_sort(bars), lambda b: b.label) AS labels,
  list_transform(list_sort(bars), lambda b: b.price) AS prices,
  CASE
    WHEN entries.object_pos IS NULL THEN 'malformed'
    WHEN symb IS NULL THEN 'no_symbol'
    WHEN list_unique(labels) < len(bars) THEN 'repeated_label'
    WHEN len(bars) <> 59 THEN 'wrong_length'
    WHEN list_count(prices) < 59 THEN 'bad_price'
    ELSE 'accepted'
  END AS verdict
FROM entries
