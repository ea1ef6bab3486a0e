-- Per touched table and date: stored rows before and after the merge, events
-- new to the store, and events whose kept row matches none of their stored rows.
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
SELECT 'T' AS rec_type, d.trade_dt,
    (SELECT count(*) FROM eod_trades s WHERE s.trade_dt = d.trade_dt) AS rows_before,
    (SELECT count(*) FROM kept_t k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt) AS rows_after,
    (SELECT count(*) FROM kept_t k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt AND NOT EXISTS (
        SELECT 1 FROM eod_trades s WHERE s.trade_dt = k.trade_dt AND s.symbol = k.symbol AND s.exchange = k.exchange
          AND s.event_tm = k.event_tm AND s.event_seq_nb = k.event_seq_nb)) AS new_events,
    (SELECT count(*) FROM kept_t k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt AND EXISTS (
        SELECT 1 FROM eod_trades s WHERE s.trade_dt = k.trade_dt AND s.symbol = k.symbol AND s.exchange = k.exchange
          AND s.event_tm = k.event_tm AND s.event_seq_nb = k.event_seq_nb)
      AND NOT EXISTS (SELECT 1 FROM eod_trades s WHERE (s.trade_dt, s.symbol, s.exchange, s.event_tm, s.event_seq_nb, s.arrival_tm, s.trade_pr) = (k.trade_dt, k.symbol, k.exchange, k.event_tm, k.event_seq_nb, k.arrival_tm, k.trade_pr))) AS corrected_events
FROM (SELECT DISTINCT trade_dt FROM b_t) d
UNION ALL
SELECT 'Q' AS rec_type, d.trade_dt,
    (SELECT count(*) FROM eod_quotes s WHERE s.trade_dt = d.trade_dt) AS rows_before,
    (SELECT count(*) FROM kept_q k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt) AS rows_after,
    (SELECT count(*) FROM kept_q k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt AND NOT EXISTS (
        SELECT 1 FROM eod_quotes s WHERE s.trade_dt = k.trade_dt AND s.symbol = k.symbol AND s.exchange = k.exchange
          AND s.event_tm = k.event_tm AND s.event_seq_nb = k.event_seq_nb)) AS new_events,
    (SELECT count(*) FROM kept_q k WHERE k.trade_dt IS NOT DISTINCT FROM d.trade_dt AND EXISTS (
        SELECT 1 FROM eod_quotes s WHERE s.trade_dt = k.trade_dt AND s.symbol = k.symbol AND s.exchange = k.exchange
          AND s.event_tm = k.event_tm AND s.event_seq_nb = k.event_seq_nb)
      AND NOT EXISTS (SELECT 1 FROM eod_quotes s WHERE (s.trade_dt, s.symbol, s.exchange, s.event_tm, s.event_seq_nb, s.arrival_tm, s.bid_pr, s.bid_size, s.ask_pr, s.ask_size) = (k.trade_dt, k.symbol, k.exchange, k.event_tm, k.event_seq_nb, k.arrival_tm, k.bid_pr, k.bid_size, k.ask_pr, k.ask_size))) AS corrected_events
FROM (SELECT DISTINCT trade_dt FROM b_q) d
