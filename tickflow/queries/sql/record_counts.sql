-- Staged rows per record type.
SELECT partition, count(*) AS row_count FROM tick_events GROUP BY partition
