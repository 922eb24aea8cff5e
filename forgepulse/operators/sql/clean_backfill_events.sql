-- The events of the second delivery that have a type and a valid date.
SELECT * FROM (
    SELECT
        event_id,
        file_name,
        type AS event_type,
        actor.id AS user_id,
        actor.login AS user_login,
        repo.id AS repo_id,
        repo.name AS repo_name,
        try_cast(
            regexp_extract(
                regexp_extract(created_at, '\d{4}(-\d\d?){0,2}') || '-1-1', '^\d+-\d+-\d+'
            ) AS DATE
        ) AS date,
        payload.action AS action
    FROM backfill_events
    WHERE regexp_matches(created_at, '^ *\d{4}(-\d\d?-\d\d?[T ]|(-\d\d?){0,2} *$)')
)
WHERE event_type IS NOT NULL AND date IS NOT NULL
