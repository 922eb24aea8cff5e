-- uses: first_stars, shared_stargazers
WITH sizes AS (SELECT repo_id AS id, count(*) AS n FROM first_stars GROUP BY ALL HAVING n >= 5)
SELECT
    a.id AS repo_id_a,
    b.id AS repo_id_b,
    shared_users,
    shared_users / (a.n + b.n - shared_users) AS similarity
FROM shared_stargazers JOIN sizes a ON a.id = repo_id JOIN sizes b ON b.id = other_repo_id
WHERE a.id < b.id AND similarity >= 0.5
