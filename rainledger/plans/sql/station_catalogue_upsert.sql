WITH supplement AS (
    SELECT * FROM ${supplement_entries}
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_id DESC) = 1
)
SELECT station, coalesce(s.latitude, c.latitude) AS latitude,
       coalesce(s.longitude, c.longitude) AS longitude,
       c.latitude AS old_latitude, c.longitude AS old_longitude,
       CASE WHEN c.latitude IS NULL THEN 'new'
            WHEN s.latitude IS NULL THEN 'kept'
            WHEN s.latitude = c.latitude AND s.longitude = c.longitude THEN 'confirmed'
            ELSE 'moved' END AS status
FROM ${positions} AS c FULL JOIN supplement AS s USING (station)
