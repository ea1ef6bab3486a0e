-- Staging then reading back returns the staged rows unchanged.
SELECT * FROM tick_events
