-- The original load: stored rows plus the batch rows at the latest arrival of their id.
WITH b_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM tick_events WHERE partition = 'T' AND arrival_tm IS NOT NULL
    QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb)
), b_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM tick_events WHERE partition = 'Q' AND arrival_tm IS NOT NULL
    QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb)
), all_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades UNION ALL SELECT * FROM b_t
), all_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes UNION ALL SELECT * FROM b_q
)
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
    CAST(NULL AS DECIMAL(17, 14)) AS bid_pr, CAST(NULL AS INTEGER) AS bid_size,
    CAST(NULL AS DECIMAL(17, 14)) AS ask_pr, CAST(NULL AS INTEGER) AS ask_size
FROM all_t
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, NULL, bid_pr, bid_size, ask_pr, ask_size
FROM all_q
