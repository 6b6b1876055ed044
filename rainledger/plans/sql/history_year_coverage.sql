WITH history AS ${full_name_history}
SELECT country, count(*) AS n_years, min(yy) AS first_year, max(yy) AS last_year,
       count(*) FILTER (avg_prcp IS NULL) AS n_empty_years,
       (SELECT count(DISTINCT yy) FROM history) AS n_years_overall
FROM history
GROUP BY country
