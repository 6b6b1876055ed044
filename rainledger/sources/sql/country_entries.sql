SELECT t[1] AS code,
       regexp_replace(regexp_replace(line, '^[[:space:]]*[^[:space:]]+[[:space:]]+', ''),
                      '[[:space:]]+$', '') AS country,
       t[2] AS first_token
FROM (SELECT line, regexp_extract_all(line, '[^[:space:]]+') AS t FROM country_lines)
WHERE len(t) >= 2
