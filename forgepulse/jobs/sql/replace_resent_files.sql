-- Both rollups over the first of the fullest copies of each file.
WITH copies AS (
    SELECT *, 0 AS delivery_no FROM raw_events
    UNION ALL BY NAME
    SELECT * FROM refetched_events
),
held AS (
    SELECT file_name, delivery_no FROM copies
    GROUP BY file_name, delivery_no
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, delivery_no) = 1
),
events AS (
    SELECT
        *,
        try_cast(
            regexp_extract(
                regexp_extract(created_at, '\d{4}(-\d\d?){0,2}') || '-1-1', '^\d+-\d+-\d+'
            ) AS DATE
        ) AS date
    FROM copies JOIN held USING (file_name, delivery_no)
    WHERE type IS NOT NULL
        AND regexp_matches(created_at, '^ *\d{4}(-\d\d?-\d\d?[T ]|(-\d\d?){0,2} *$)')
),
sides AS (
    SELECT 'repo_aggregates' AS rollup_name, repo.id AS id, repo.name AS name, actor.id AS other, *
    FROM events
    UNION ALL
    SELECT 'user_aggregates', actor.id, actor.login, repo.id, * FROM events
)
SELECT
    rollup_name, date, id AS entity_id, name AS entity_name,
    count(DISTINCT other) FILTER (type = 'WatchEvent') AS num_stars,
    CASE WHEN rollup_name = 'repo_aggregates'
        THEN count(DISTINCT other) FILTER (type = 'ForkEvent') END AS num_forks,
    count(*) FILTER (type = 'IssuesEvent' AND payload.action = 'opened') AS num_issues_created,
    count(*) FILTER (type = 'PullRequestEvent' AND payload.action = 'opened') AS num_prs_created
FROM sides
WHERE date IS NOT NULL
GROUP BY rollup_name, date, id, name
