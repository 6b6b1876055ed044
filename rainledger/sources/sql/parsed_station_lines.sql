-- The station entries among the rows of a table named catalogue_lines.
SELECT line_id, t[1] AS station, try_cast(t[2] AS DOUBLE) AS latitude,
       try_cast(t[3] AS DOUBLE) AS longitude
FROM (SELECT line_id, regexp_extract_all(line, '[^[:space:]]+') AS t FROM catalogue_lines)
WHERE regexp_full_match(t[2], '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(t[3], '[+-]?[0-9]+(\.[0-9]+)?')
  AND abs(latitude) <= 90 AND abs(longitude) <= 180
