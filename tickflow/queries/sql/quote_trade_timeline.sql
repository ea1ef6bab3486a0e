-- Stored trades and quotes (uncorrected) in one tagged shape, each distinct row once.
SELECT DISTINCT * FROM (
    SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
        CAST(NULL AS DECIMAL(17, 14)) AS bid_pr, CAST(NULL AS INTEGER) AS bid_size,
        CAST(NULL AS DECIMAL(17, 14)) AS ask_pr, CAST(NULL AS INTEGER) AS ask_size
    FROM eod_trades
    UNION ALL
    SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, NULL,
        bid_pr, bid_size, ask_pr, ask_size
    FROM eod_quotes
)
