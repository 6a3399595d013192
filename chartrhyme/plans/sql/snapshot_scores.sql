SELECT symb, q.age, w.start_idx, w.labels[1] AS start_label, w.labels[59] AS end_label,
  w.labels[59] < q.labels[1] AS is_past, $similarity AS similarity
FROM accepted_snapshots q JOIN history_windows w USING (symb)
WHERE q.span > 0 AND w.span > 0
