-- Each line that is neither blank nor a header, with its fields and the reason to reject it.
WITH split AS (
    SELECT
        *,
        [if(text IN ('', 'null'), NULL, text) FOR text IN string_split(line_text, ',')] AS fields
    FROM log_lines
    WHERE layout IN ('labelled', 'scoring')
        AND trim(line_text, ' ') <> '' AND NOT contains(line_text, 'User_id')
),
typed AS (
    SELECT
        *,
        [
            if(regexp_full_match(text, '-?[0-9]+(\.0)?'),
                try_cast(split_part(text, '.', 1) AS BIGINT), NULL)
            FOR text IN fields
        ] AS numbers
    FROM split
)
SELECT
    *,
    CASE
        WHEN len(fields) <> if(layout = 'labelled', 7, 6) THEN 'field_count'
        WHEN fields[1] IS NULL OR fields[2] IS NULL
            OR (layout = 'scoring' AND (fields[3] IS NULL OR fields[6] IS NULL))
            THEN 'missing_value'
        WHEN list_bool_or([fields[i] IS NOT NULL AND numbers[i] IS NULL FOR i IN [1, 2, 3]])
            OR list_bool_or([
                fields[i] IS NOT NULL AND try_cast(numbers[i] AS INTEGER) IS NULL
                FOR i IN [5, 6, 7]
            ])
            THEN 'bad_number'
    END AS reason
FROM typed
