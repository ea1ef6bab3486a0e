-- Per stored table and date: rows, distinct events, exact repeats, and events
-- stored in two or more distinct versions.
SELECT 'T' AS rec_type, trade_dt, sum(n) AS rows, count(DISTINCT (trade_dt, symbol, exchange, event_tm, event_seq_nb)) AS events,
    sum(n) - count(*) AS repeated_rows,
    (SELECT count(*) FROM (SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades) x
        WHERE x.trade_dt = g.trade_dt GROUP BY ALL HAVING count(*) >= 2)) AS multi_version_events
FROM (SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, count(*) AS n FROM eod_trades GROUP BY ALL) g
GROUP BY trade_dt
UNION ALL
SELECT 'Q' AS rec_type, trade_dt, sum(n) AS rows, count(DISTINCT (trade_dt, symbol, exchange, event_tm, event_seq_nb)) AS events,
    sum(n) - count(*) AS repeated_rows,
    (SELECT count(*) FROM (SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb FROM (SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes) x
        WHERE x.trade_dt = g.trade_dt GROUP BY ALL HAVING count(*) >= 2)) AS multi_version_events
FROM (SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size, count(*) AS n FROM eod_quotes GROUP BY ALL) g
GROUP BY trade_dt
