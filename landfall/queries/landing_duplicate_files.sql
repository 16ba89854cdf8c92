-- Files whose records equal, in order, those of a file that landed before them.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS record
    FROM landing_lines
    WHERE ends_with(file_path, '.csv')
),
files AS (
    SELECT file_path, min(landed_at) AS landed_at,
        list(record ORDER BY line_no) FILTER (line_no > 1 AND record <> '') AS records
    FROM lines
    GROUP BY file_path
)
SELECT file_path,
    first_value(file_path) OVER (PARTITION BY records ORDER BY landed_at, file_path)
        AS original_path,
    len(records) AS record_count
FROM files
WHERE len(records) > 0
QUALIFY file_path <> original_path
