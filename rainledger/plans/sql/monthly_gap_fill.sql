WITH totals AS ${month_totals},
     spans AS (SELECT station, unnest(range(min(month), max(month))) AS month
               FROM totals SEMI JOIN ${positions} USING (station)
               GROUP BY station),
     gaps AS (SELECT * FROM spans ANTI JOIN totals USING (station, month))
SELECT gaps.station, (gaps.month // 12)::INTEGER AS yy, (gaps.month % 12 + 1)::INTEGER AS mm,
       count(total)::INTEGER AS n_neighbours,
       sum(total / pow(greatest(distance_km, 1), 2))
           / sum(1 / pow(greatest(distance_km, 1), 2)) FILTER (total IS NOT NULL) AS estimate
FROM gaps
LEFT JOIN ${gauge_neighbours} AS link ON link.station = gaps.station
LEFT JOIN totals ON totals.station = link.neighbour AND totals.month = gaps.month
GROUP BY gaps.station, gaps.month
