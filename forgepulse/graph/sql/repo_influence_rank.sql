-- uses: first_stars
WITH RECURSIVE links AS (
    SELECT 'user' || user_id AS source, 'repo' || repo_id AS target FROM first_stars
    UNION ALL
    SELECT 'repo' || repo_id, 'user' || user_id FROM first_stars
),
scores AS (
    SELECT 0 AS iteration, source AS node, count(*) AS degree, 1.0::DOUBLE AS score
    FROM links
    GROUP BY source
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN links ON source = node
    WHERE iteration < 20
    GROUP BY iteration, target
)
SELECT substr(node, 5)::BIGINT AS repo_id, degree AS stargazers, score
FROM scores
WHERE iteration = 20 AND starts_with(node, 'repo')
