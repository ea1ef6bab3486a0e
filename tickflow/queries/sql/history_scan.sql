-- All stored trades of all dates.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM eod_trades
