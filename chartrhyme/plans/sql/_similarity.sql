-- Pearson correlation of the shapes `q` and `w`; null if either is flat.
CASE WHEN q.norm * w.norm > 0 THEN greatest(-1, least(1,
  (len(q.steps) * list_dot_product(q.steps, w.steps)::BIGINT - q.total::BIGINT * w.total::BIGINT)
  / (q.norm * w.norm)
)) END
