-- Each item's first opening, and its first closing at or after that.
-- uses: input_lines
WITH fields AS (
    SELECT
        doc -> '$.repo.id' AS repo_id,
        CASE doc ->> '$.type' WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS item_kind,
        CASE doc ->> '$.type'
            WHEN 'IssuesEvent' THEN doc -> '$.payload.issue.number'
            WHEN 'PullRequestEvent' THEN doc -> '$.payload.number'
        END AS item_no,
        doc ->> '$.payload.action' AS action,
        doc ->> '$.created_at' AS created_at
    FROM input_lines
),
events AS (
    SELECT
        try_cast(repo_id::VARCHAR AS BIGINT) AS repo_id,
        item_kind,
        try_cast(item_no::VARCHAR AS BIGINT) AS item_no,
        action,
        try_strptime(left(created_at, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
            try_cast(substr(created_at, 20, 3) AS INTEGER) * 60
            + try_cast(substr(created_at, 20, 1) || substr(created_at, 24, 2) AS INTEGER),
            0
        )) AS event_time
    FROM fields
    WHERE json_type(fields.repo_id) LIKE '%BIGINT' AND json_type(fields.item_no) LIKE '%BIGINT'
        AND regexp_full_match(
            created_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
        )
),
openings AS (
    SELECT repo_id, item_kind, item_no, min(event_time) AS opened_at
    FROM events
    WHERE action = 'opened' AND COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, date_diff('second', opened_at, closed_at) AS seconds_to_close
FROM (
    SELECT
        repo_id, item_kind, item_no, opened_at,
        min(event_time) FILTER (action = 'closed' AND event_time >= opened_at) AS closed_at
    FROM openings JOIN events USING (repo_id, item_kind, item_no)
    GROUP BY ALL
)
