SELECT *, $shape
FROM (
  SELECT pattern_id, pattern_name, list_filter(points, lambda p: isfinite(p)) AS prices
  FROM chart_patterns
  WHERE len(points) = 59
)
WHERE len(prices) = 59
