-- One latest-arriving version per staged event, ties by price and size columns.
SELECT trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange,
    trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM tick_events
WHERE partition IN ('T', 'Q') AND arrival_tm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
    ORDER BY arrival_tm DESC, trade_pr DESC, trade_size DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
