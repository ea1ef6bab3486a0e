-- Corrected trades and quotes interleaved per key (trades before quotes at one
-- instant), each with the last trade price and its two-trade moving average.
WITH t AS (
    SELECT * FROM eod_trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), q AS (
    SELECT * FROM eod_quotes
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), ma AS (
    SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
        CAST((trade_pr + coalesce(lag(trade_pr) OVER (
            PARTITION BY symbol, exchange ORDER BY event_tm, event_seq_nb, trade_dt), trade_pr)) * 0.5
            AS DECIMAL(21, 18)) AS moving_avg, 0 AS kind
    FROM t
), tl AS (
    SELECT * FROM ma
    UNION ALL
    SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, NULL, NULL, 1 FROM q
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
    CAST(last_value(trade_pr IGNORE NULLS) OVER w AS DECIMAL(17, 14)) AS last_trade_pr,
    CAST(last_value(moving_avg IGNORE NULLS) OVER w AS DECIMAL(21, 18)) AS last_moving_avg_pr
FROM tl
WINDOW w AS (PARTITION BY symbol, exchange ORDER BY event_tm, kind, event_seq_nb, trade_dt
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
