SELECT station, count(*)::INTEGER AS n_years, avg(max_prcp) AS mean_max,
       stddev_samp(max_prcp) AS sd_max,
       mean_max - sd_max * sqrt(6) / pi() * (0.5772156649 + ln(ln(10 / 9))) AS level_10,
       mean_max - sd_max * sqrt(6) / pi() * (0.5772156649 + ln(ln(50 / 49))) AS level_50,
       mean_max - sd_max * sqrt(6) / pi() * (0.5772156649 + ln(ln(100 / 99))) AS level_100
FROM ${full_years}
GROUP BY station
HAVING count(*) >= 8
