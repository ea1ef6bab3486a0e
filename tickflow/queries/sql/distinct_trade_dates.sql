-- Trade dates among staged trades, as dates and as text.
SELECT DISTINCT trade_dt, strftime(trade_dt, '%Y-%m-%d') AS date_text
FROM tick_events WHERE partition = 'T' AND trade_dt IS NOT NULL
