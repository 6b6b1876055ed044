WITH days AS (SELECT station, day, prcp >= 10 AS is_wet FROM ${daily_amounts})
SELECT today.station, month(today.day)::INTEGER AS mm,
       count(*) FILTER (NOT eve.is_wet) AS n_after_dry,
       count(*) FILTER (eve.is_wet) AS n_after_wet,
       avg(today.is_wet::INTEGER) FILTER (NOT eve.is_wet) AS p_after_dry,
       avg(today.is_wet::INTEGER) FILTER (eve.is_wet) AS p_after_wet
FROM days AS today LEFT JOIN days AS eve ON eve.station = today.station AND eve.day = today.day - 1
GROUP BY ALL
