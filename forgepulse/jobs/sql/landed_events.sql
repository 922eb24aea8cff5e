-- The clean events of both deliveries, without the files that were sent again.
-- uses: clean_events, clean_backfill_events
SELECT *, false AS is_new FROM clean_events
UNION ALL
SELECT *, true FROM clean_backfill_events WHERE file_name NOT IN (SELECT file_name FROM raw_events)
