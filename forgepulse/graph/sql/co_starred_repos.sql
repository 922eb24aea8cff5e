-- uses: shared_stargazers
SELECT
    repo_id,
    row_number() OVER (PARTITION BY repo_id ORDER BY shared_users DESC, other_repo_id)::INTEGER
        AS rank_no,
    other_repo_id,
    shared_users
FROM shared_stargazers
WHERE shared_users >= 2
QUALIFY rank_no <= 5
