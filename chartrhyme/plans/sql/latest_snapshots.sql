SELECT symb, pos, label, price, if(span > 0, step / 1e6, NULL) AS scaled
FROM snapshot_bars
WHERE age = 1
