WITH fields AS (
    SELECT line_id,
           [regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR field IN string_split(line, '  ')] || ['', ''] AS f
    FROM station_supplement_lines
), numbers AS (
    SELECT *, [CASE WHEN field = '' THEN 0
                    WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN try_cast(field AS DOUBLE) END FOR field IN f] AS n
    FROM fields
)
SELECT line_id, f[1] AS station, n[2] AS latitude, n[3] AS longitude,
       f[2] = '' OR f[3] = '' AS defaulted
FROM numbers
WHERE f[1] <> ''
