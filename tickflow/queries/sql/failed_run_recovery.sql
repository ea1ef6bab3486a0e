-- The report of reloaded and failed dates: only batch rows whose load failed are merged.
WITH failed AS (
    SELECT job_id FROM job_log
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY execution_time DESC, job_status = 'failed' DESC) = 1 AND job_status = 'failed'
), b_t AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM tick_events WHERE partition = 'T' AND arrival_tm IS NOT NULL
        AND 'EOD_load_trades_' || strftime(trade_dt, '%Y-%m-%d') IN (SELECT job_id FROM failed)
), b_q AS (
    SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM tick_events WHERE partition = 'Q' AND arrival_tm IS NOT NULL
        AND 'EOD_load_quotes_' || strftime(trade_dt, '%Y-%m-%d') IN (SELECT job_id FROM failed)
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
), t AS (
    SELECT * FROM final_t
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, trade_pr DESC) = 1
), q AS (
    SELECT * FROM final_q
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC, bid_pr DESC, bid_size DESC, ask_pr DESC, ask_size DESC) = 1
), ma AS (
    SELECT symbol, exchange, event_tm, event_seq_nb, trade_dt, trade_pr,
        CAST((trade_pr + coalesce(lag(trade_pr) OVER (
            PARTITION BY symbol, exchange ORDER BY event_tm, event_seq_nb, trade_dt), trade_pr)) * 0.5
            AS DECIMAL(21, 18)) AS moving_avg
    FROM t
), last_at AS (
    SELECT * FROM ma
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, event_tm ORDER BY event_seq_nb DESC, trade_dt DESC) = 1
), closes AS (
    SELECT trade_dt, symbol, exchange, trade_pr AS closing_pr FROM t
    QUALIFY row_number() OVER (
        PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC, event_seq_nb DESC) = 1
), qdays AS (
    SELECT DISTINCT symbol, exchange, trade_dt FROM q
), prev AS (
    SELECT d.symbol, d.exchange, d.trade_dt, c.closing_pr
    FROM qdays d ASOF LEFT JOIN closes c
      ON d.symbol = c.symbol AND d.exchange = c.exchange AND d.trade_dt > c.trade_dt
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
    q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    CAST(l.trade_pr AS DECIMAL(17, 14)) AS last_trade_pr,
    CAST(l.moving_avg AS DECIMAL(21, 18)) AS last_moving_avg_pr,
    CAST(q.bid_pr - p.closing_pr AS DECIMAL(18, 14)) AS bid_pr_movement,
    CAST(q.ask_pr - p.closing_pr AS DECIMAL(18, 14)) AS ask_pr_movement
FROM q
ASOF LEFT JOIN last_at l
  ON q.symbol = l.symbol AND q.exchange = l.exchange AND q.event_tm >= l.event_tm
LEFT JOIN prev p
  ON q.symbol = p.symbol AND q.exchange = p.exchange AND q.trade_dt = p.trade_dt
WHERE 'analytical_ETL_report_' || strftime(q.trade_dt, '%Y-%m-%d') IN (SELECT job_id FROM failed)
    OR q.trade_dt >= (SELECT min(trade_dt) FROM (SELECT trade_dt FROM b_t UNION ALL SELECT trade_dt FROM b_q))
