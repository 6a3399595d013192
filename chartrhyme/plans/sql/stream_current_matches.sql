SELECT symb, last_label, prices[59] AS last_price, start_label, end_label, similarity
FROM snapshot_matches
WHERE age = 1
