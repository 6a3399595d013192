SELECT session_date, unnest(range(open_ts, close_ts, INTERVAL 1 MINUTE)) AS minute_ts
FROM trading_sessions
