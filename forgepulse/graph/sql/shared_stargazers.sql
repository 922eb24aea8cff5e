-- Every ordered pair of repositories with a stargazer in common.
-- uses: first_stars
SELECT a.repo_id, b.repo_id AS other_repo_id, count(*) AS shared_users
FROM first_stars a JOIN first_stars b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id
GROUP BY ALL
