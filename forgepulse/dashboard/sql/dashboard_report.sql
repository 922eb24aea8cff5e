-- uses: repo_daily, user_daily
WITH repo_amounts AS (
    SELECT
        date,
        repo_id,
        repo_name,
        unnest(['Stars', 'Forks', 'Issues Created', 'PRs Created']) AS metric,
        unnest([num_stars, num_forks, num_issues_created, num_prs_created]) AS amount
    FROM repo_daily
),
summary AS (
    SELECT
        'summary' AS panel,
        unnest(['Total Stars', 'Total Forks', 'Issues Created', 'PRs Created']) AS metric,
        1 AS row_no,
        NULL::VARCHAR AS label,
        unnest([sum(num_stars), sum(num_forks), sum(num_issues_created), sum(num_prs_created)])
            AS amount
    FROM repo_daily
),
top_repos AS (
    SELECT
        'top_repos',
        metric,
        row_number() OVER (PARTITION BY metric ORDER BY sum(amount) DESC, repo_id, repo_name)
            AS row_no,
        repo_name,
        sum(amount)
    FROM repo_amounts
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY metric, repo_id, repo_name
    QUALIFY row_no <= 20
),
ranked_users AS (
    SELECT
        user_login,
        [sum(num_starred_projects), sum(num_issues_created), sum(num_prs_created)] AS parts,
        sum(num_starred_projects + num_issues_created + num_prs_created) AS total,
        row_number() OVER (ORDER BY total DESC, user_id, user_login) AS row_no
    FROM user_daily
    WHERE user_id IS NOT NULL AND user_login IS NOT NULL
    GROUP BY user_id, user_login
),
top_users AS (
    SELECT
        'top_users',
        unnest(['Stars Given', 'Issues Opened', 'PRs Opened', 'Total']),
        row_no,
        user_login,
        unnest(list_append(parts, total))
    FROM ranked_users
    WHERE row_no <= 20
),
trend AS (
    SELECT
        'trend',
        metric,
        row_number() OVER (PARTITION BY metric ORDER BY date),
        date::VARCHAR,
        sum(amount)
    FROM repo_amounts
    GROUP BY metric, date
)
SELECT
    panel,
    metric,
    row_no::INTEGER AS row_no,
    label,
    coalesce(amount, 0)::BIGINT AS amount,
    CASE WHEN panel = 'summary' THEN format('{:,}', coalesce(amount, 0)::BIGINT) END AS shown
FROM (FROM summary UNION ALL FROM top_repos UNION ALL FROM top_users UNION ALL FROM trend)
