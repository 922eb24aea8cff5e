-- uses: top_users_by_activity
SELECT
    user_login AS "User",
    num_starred_projects AS "Stars Given",
    num_issues_created AS "Issues Opened",
    num_prs_created AS "PRs Opened",
    total_activity AS "Total"
FROM top_users_by_activity
ORDER BY rank_no
