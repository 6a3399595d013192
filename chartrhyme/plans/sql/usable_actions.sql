SELECT DISTINCT action_id, symb, strftime(effective_date, '%Y%m%d') AS effective, price_factor
FROM corporate_actions
WHERE symb IS NOT NULL AND price_factor > 0 AND isfinite(price_factor)
  AND effective_date <= DATE '2024-03-20'
