WITH RECURSIVE candidates AS (SELECT * FROM similarity_profile WHERE similarity IS NOT NULL),
$apart
SELECT symb, match_rank, start_idx, start_ts, end_ts, similarity FROM picks
