-- uses: input_lines
WITH top_level AS (
    SELECT line_id, member.key AS field_path, member.type AS kind, member.value AS content
    FROM input_lines, json_each(doc) AS member
    WHERE doc IS NOT NULL
),
nested AS (
    SELECT line_id, field_path || '.' || member.key, member.type
    FROM (FROM top_level WHERE field_path IN ('actor', 'repo', 'payload') AND kind = 'OBJECT'),
        json_each(content) AS member
)
SELECT
    field_path,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
        ELSE 'number'
    END AS json_kind,
    count(DISTINCT line_id) AS line_count,
    field_path IN (
        'type', 'actor', 'actor.id', 'actor.login', 'repo', 'repo.id', 'repo.name', 'payload',
        'payload.action', 'created_at'
    ) AS in_schema
FROM (SELECT line_id, field_path, kind FROM top_level UNION ALL FROM nested)
GROUP BY ALL
