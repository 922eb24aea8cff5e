-- Every raw event, flattened, with the day written in created_at or null.
SELECT
    event_id,
    file_name,
    type AS event_type,
    actor.id AS user_id,
    actor.login AS user_login,
    repo.id AS repo_id,
    repo.name AS repo_name,
    CASE WHEN regexp_matches(created_at, '^ *\d{4}(-\d\d?-\d\d?[T ]|(-\d\d?){0,2} *$)') THEN
        try_cast(
            regexp_extract(
                regexp_extract(created_at, '\d{4}(-\d\d?){0,2}') || '-1-1', '^\d+-\d+-\d+'
            ) AS DATE
        )
    END AS date,
    payload.action AS action
FROM raw_events
