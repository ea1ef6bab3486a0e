-- The stored tables after merging the staged batch: untouched dates as stored,
-- touched dates reduced to one latest version per event.
WITH b_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM tick_events WHERE partition = 'T' AND arrival_tm IS NOT NULL
), b_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM tick_events WHERE partition = 'Q' AND arrival_tm IS NOT NULL
), d_t AS (
    SELECT DISTINCT trade_dt FROM b_t WHERE trade_dt IS NOT NULL
), d_q AS (
    SELECT DISTINCT trade_dt FROM b_q WHERE trade_dt IS NOT NULL
), pool_t AS (
    SELECT * FROM b_t
    UNION ALL
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades WHERE trade_dt IN (SELECT trade_dt FROM d_t)
), pool_q AS (
    SELECT * FROM b_q
    UNION ALL
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes WHERE trade_dt IN (SELECT trade_dt FROM d_q)
), kept_t AS (
    SELECT * FROM pool_t
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), kept_q AS (
    SELECT * FROM pool_q
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), final_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades WHERE trade_dt NOT IN (SELECT trade_dt FROM d_t)
    UNION ALL
    SELECT * FROM kept_t
), final_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM eod_quotes WHERE trade_dt NOT IN (SELECT trade_dt FROM d_q)
    UNION ALL
    SELECT * FROM kept_q
)
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
    CAST(NULL AS DECIMAL(17, 14)) AS bid_pr, CAST(NULL AS INTEGER) AS bid_size,
    CAST(NULL AS DECIMAL(17, 14)) AS ask_pr, CAST(NULL AS INTEGER) AS ask_size
FROM final_t
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, NULL, bid_pr, bid_size, ask_pr, ask_size
FROM final_q
