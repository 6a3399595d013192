SELECT symb, label, price,
  len([a FOR a IN coalesce(actions, []) IF label < a.effective]) AS action_count,
  $factor AS factor, price * $factor AS adjusted_price
FROM (SELECT *, row(label, price) AS bar FROM history_load) LEFT JOIN symbol_actions USING (symb)
