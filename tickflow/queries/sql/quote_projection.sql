-- Staged quotes cut to the stored quote columns.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
FROM tick_events WHERE partition = 'Q'
