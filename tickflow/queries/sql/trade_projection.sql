-- Staged trades cut to the stored trade columns.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM tick_events WHERE partition = 'T'
