-- Lines of feed files: csv/<folder>/NYSE/<name>.txt or json/<folder>/NASDAQ/<name>.txt.
SELECT file_path, line_no, line FROM feed_lines
WHERE regexp_full_match(file_path, '(csv/[^/]+/NYSE/[^/]+\.txt|json/[^/]+/NASDAQ/[^/]+\.txt)')
