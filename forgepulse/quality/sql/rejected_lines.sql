-- uses: dated_lines
SELECT
    line_id,
    file_name,
    CASE
        WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_object'
        WHEN (doc ->> '$.type') IS NULL THEN 'no_type'
        WHEN date IS NULL THEN 'bad_date'
    END AS reason
FROM dated_lines
WHERE reason IS NOT NULL
