-- The product, in their order, of the `actions` that apply to the bar `bar` (label, price).
list_reduce(
  list_prepend(1::DOUBLE, [a.factor FOR a IN coalesce(actions, []) IF bar[1] < a.effective]),
  lambda x, y: x * y
)
