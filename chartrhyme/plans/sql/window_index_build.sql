SELECT symb, start_idx, labels[1] AS start_label, labels[59] AS end_label, lo, span,
  nullif(total, 0) / 1e6 AS scaled_sum,
  nullif(list_sum(list_transform(steps, lambda step, pos: step * pos)), 0) / 1e6 AS weighted_sum
FROM history_windows
