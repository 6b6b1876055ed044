SELECT country, yy, avg_prcp FROM ${full_name_history} WHERE yy BETWEEN 2000 AND 2004
