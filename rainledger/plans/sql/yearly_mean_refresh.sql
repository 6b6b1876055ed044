WITH touched AS (
    SELECT DISTINCT station, floor(date / 10000)::INTEGER AS yy
    FROM ${winners}
    WHERE element = 'PRCP'
), means AS (
    SELECT station, floor(date / 10000)::INTEGER AS yy, count(value) AS n_values,
           sum(value)::DOUBLE / count(value) AS avg_prcp
    FROM ${observation_upsert}
    WHERE element = 'PRCP'
    GROUP BY ALL
)
SELECT means.*, touched.station IS NOT NULL AS refreshed
FROM means LEFT JOIN touched ON means.station = touched.station AND means.yy = touched.yy
