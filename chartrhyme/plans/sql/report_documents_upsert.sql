SELECT * FROM stream_match_report
QUALIFY batch_start = max(batch_start) OVER (PARTITION BY symb, version)
