WITH totals AS ${month_totals}
SELECT link.station, neighbour, distance_km, count(*)::INTEGER AS n_months,
       if(count(DISTINCT own.total) > 1 AND count(DISTINCT other.total) > 1,
          corr(own.total, other.total), NULL) AS correlation
FROM ${gauge_neighbours} AS link
JOIN totals AS own ON own.station = link.station
JOIN totals AS other ON other.station = neighbour AND other.month = own.month
GROUP BY ALL
HAVING count(*) >= 12
