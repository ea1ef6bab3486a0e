-- One latest version of every stored trade and quote, in the shared shape.
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
    NULL::DECIMAL(17,14) AS bid_pr, NULL::INTEGER AS bid_size, NULL::DECIMAL(17,14) AS ask_pr, NULL::INTEGER AS ask_size
FROM eod_trades
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm DESC, trade_pr DESC) = 1
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, NULL, bid_pr, bid_size, ask_pr, ask_size
FROM eod_quotes
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
