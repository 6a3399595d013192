SELECT * EXCLUDE (labels, prices, steps), (generate_subscripts(labels, 1) - 1)::INT AS pos,
  unnest(labels) AS label, unnest(prices) AS price, unnest(steps) AS step
FROM accepted_snapshots
