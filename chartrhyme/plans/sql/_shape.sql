-- Columns that describe the list `prices`. `steps` are its scaled values in whole millionths.
list_min(prices) AS lo,
list_max(prices) - lo AS span,
list_transform(prices, lambda p: floor((p - lo) / if(span > 0, span, 1) * 1e6)) AS steps,
list_sum(steps) AS total,
sqrt(len(prices) * list_dot_product(steps, steps) - total * total) AS norm
