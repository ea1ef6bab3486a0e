-- Every staged row at the latest arrival of its event.
SELECT trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange,
    trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM tick_events
WHERE partition IN ('T', 'Q') AND arrival_tm IS NOT NULL
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
