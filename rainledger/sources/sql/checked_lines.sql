SELECT line_id, file_name, line, len(f) AS n_fields,
       nullif(f[1], '') AS station,
       if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS INTEGER), NULL) AS date,
       nullif(f[3], '') AS element,
       if(regexp_full_match(f[4], '[+-]?[0-9]+'), try_cast(f[4] AS INTEGER), NULL) AS value,
       nullif(f[5], '') AS mflag, nullif(f[6], '') AS qflag,
       nullif(f[7], '') AS sflag, nullif(f[8], '') AS obstime,
       CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
            WHEN station IS NULL OR element IS NULL THEN 'no_key'
            WHEN date IS NULL THEN 'bad_date'
            WHEN f[4] <> '' AND value IS NULL THEN 'bad_value'
            ELSE 'readable' END AS verdict
FROM (SELECT *, string_split(line, ',') AS f FROM observation_lines)
