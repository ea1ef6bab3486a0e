-- Staged trades (partition 'T'), all columns, repeats included.
SELECT * FROM tick_events WHERE partition = 'T'
