SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'no_key') AS n_no_key,
       count(*) FILTER (verdict = 'bad_date') AS n_bad_date,
       count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
       count(*) FILTER (verdict = 'readable') AS n_readable,
       count(*) FILTER (verdict = 'readable' AND n_fields <> 8) AS n_irregular,
       n_readable - count(DISTINCT line) FILTER (verdict = 'readable') AS n_repeats
FROM ${checked_lines}
GROUP BY file_name
