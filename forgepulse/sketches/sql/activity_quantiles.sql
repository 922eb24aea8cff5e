-- uses: repo_daily, user_daily
WITH activities AS (
    SELECT 'repo_aggregates' AS rollup_name, date,
        num_stars + num_forks + num_issues_created + num_prs_created AS activity
    FROM repo_daily
    UNION ALL
    SELECT 'user_aggregates', date, num_starred_projects + num_issues_created + num_prs_created
    FROM user_daily
)
SELECT
    rollup_name,
    date,
    per_mille,
    len(sorted) AS row_count,
    sorted[(per_mille * len(sorted) + 999) // 1000] AS activity
FROM (
    SELECT rollup_name, date, list(activity ORDER BY activity) AS sorted
    FROM activities
    GROUP BY rollup_name, date
), unnest([500, 900, 990, 999]) AS wanted (per_mille)
