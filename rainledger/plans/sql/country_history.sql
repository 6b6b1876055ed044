SELECT first_token AS country, yy, avg(avg_prcp) AS avg_prcp
FROM ${yearly_means} JOIN ${country_entries} USING (code)
GROUP BY first_token, yy
