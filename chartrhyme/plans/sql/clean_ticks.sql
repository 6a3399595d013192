SELECT DISTINCT * FROM ticks
WHERE symb IS NOT NULL AND ts IS NOT NULL AND price > 0 AND isfinite(price)
