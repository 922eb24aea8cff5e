-- Events with a type and an exact time, which is given in UTC.
SELECT * FROM (
    SELECT
        type AS event_type,
        actor.id AS user_id,
        actor.login AS user_login,
        repo.id AS repo_id,
        repo.name AS repo_name,
        try_strptime(left(created_at, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
            try_cast(substr(created_at, 20, 3) AS INTEGER) * 60
            + try_cast(substr(created_at, 20, 1) || substr(created_at, 24, 2) AS INTEGER),
            0
        )) AS event_time,
        payload.action AS action
    FROM raw_events
    WHERE regexp_full_match(
        created_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
    )
)
WHERE event_type IS NOT NULL AND event_time IS NOT NULL
