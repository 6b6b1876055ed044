WITH unscaled AS (SELECT *, 2020 AS yy FROM ${scoring_entries}, ${current_model}),
     ahead AS (SELECT country, avg(prediction) AS forecast_prcp
               FROM ${scored_rows} JOIN ${country_entries} USING (code)
               GROUP BY country),
     past AS (SELECT country, avg(avg_prcp) AS history_prcp
              FROM ${full_name_history}
              WHERE avg_prcp IS NOT NULL
              GROUP BY country)
SELECT country, history_prcp, forecast_prcp,
       if(history_prcp > 0, 100 * forecast_prcp / history_prcp, NULL) AS percent_of_history
FROM past JOIN ahead USING (country)
