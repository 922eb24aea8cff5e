-- Events with a type and a valid date, with their id and file.
-- uses: dated_events
SELECT * FROM dated_events WHERE event_type IS NOT NULL AND date IS NOT NULL
