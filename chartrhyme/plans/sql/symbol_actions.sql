SELECT symb,
  list({'effective': effective, 'factor': price_factor} ORDER BY effective DESC, action_id DESC)
    AS actions
FROM usable_actions
GROUP BY symb
