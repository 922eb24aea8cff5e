-- uses: first_stars
WITH RECURSIVE peeled AS (
    SELECT user_id, repo_id, true AS strong, false AS settled FROM first_stars
    UNION ALL
    SELECT *, bool_and(strong) OVER ()
    FROM (
        SELECT
            user_id,
            repo_id,
            least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY repo_id)) >= 5
                AS strong
        FROM peeled
        WHERE peeled.strong AND NOT settled
    )
)
SELECT entity_kind, entity_id, count(settled) AS core_stars, count(*) AS all_stars
FROM (
    SELECT unnest(['user', 'repo']) AS entity_kind, unnest([user_id, repo_id]) AS entity_id, settled
    FROM first_stars LEFT JOIN (FROM peeled WHERE settled) USING (user_id, repo_id)
)
GROUP BY ALL
HAVING core_stars > 0
