-- As found on an installation without Delta.
-- uses: repo_daily, user_daily
SELECT rollup_name, unnest(['csv', 'parquet']) AS file_format, 'written' AS status,
    * EXCLUDE (rollup_name)
FROM (
    SELECT
        'repo_aggregates' AS rollup_name,
        count(*) AS row_count,
        count(*) - count(repo_id) AS null_ids,
        coalesce(sum(num_stars), 0)::BIGINT AS stars,
        coalesce(sum(num_issues_created), 0)::BIGINT AS issues,
        coalesce(sum(num_prs_created), 0)::BIGINT AS prs
    FROM repo_daily
    UNION ALL
    SELECT
        'user_aggregates',
        count(*),
        count(*) - count(user_id),
        coalesce(sum(num_starred_projects), 0)::BIGINT,
        coalesce(sum(num_issues_created), 0)::BIGINT,
        coalesce(sum(num_prs_created), 0)::BIGINT
    FROM user_daily
)
UNION ALL BY NAME
SELECT unnest(['repo_aggregates', 'user_aggregates']) AS rollup_name, 'delta' AS file_format,
    'skipped' AS status
