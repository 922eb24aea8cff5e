-- The input lines with the day written in their created_at, or null.
-- uses: input_lines
SELECT
    *,
    CASE WHEN regexp_matches(created_at, '^ *\d{4}(-\d\d?-\d\d?[T ]|(-\d\d?){0,2} *$)') THEN
        try_cast(
            regexp_extract(
                regexp_extract(created_at, '\d{4}(-\d\d?){0,2}') || '-1-1', '^\d+-\d+-\d+'
            ) AS DATE
        )
    END AS date
FROM (SELECT *, doc ->> '$.created_at' AS created_at FROM input_lines)
