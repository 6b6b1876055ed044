WITH days AS ${daily_amounts}
SELECT own.station, own.day AS obs_date, own.prcp, count(other.prcp)::INTEGER AS n_neighbours,
       max(other.prcp) AS neighbour_max, own.prcp > 5 * max(other.prcp)::BIGINT AS suspect
FROM days AS own
LEFT JOIN ${gauge_neighbours} AS link ON link.station = own.station
LEFT JOIN days AS other ON other.station = link.neighbour AND other.day = own.day
WHERE own.prcp >= 500 AND own.station IN (SELECT station FROM ${positions})
GROUP BY own.station, own.day, own.prcp
