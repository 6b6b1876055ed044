WITH days AS (SELECT * FROM ${daily_weather_table})
SELECT *, 'low_above_high' AS fault FROM days WHERE tmin_c > tmax_c
UNION ALL
SELECT *, 'snow_without_precipitation' FROM days WHERE snow_mm >= 10 AND prcp_mm = 0
UNION ALL
SELECT *, 'snow_on_a_warm_day' FROM days WHERE snow_mm > 0 AND tmin_c >= 7
