WITH unscaled AS (
    SELECT *, NULL::DOUBLE AS avg_prcp
    FROM (SELECT DISTINCT * FROM forecast_requests) LEFT JOIN saved_models USING (model_id)
)
SELECT request_id,
       CASE WHEN (yy IS NOT NULL AND NOT isnan(latitude + longitude) AND latitude BETWEEN -90 AND 90
                  AND longitude BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_input'
            WHEN span IS NULL THEN 'unknown_model'
            ELSE 'ok' END AS status,
       if(status = 'ok', prediction, NULL) AS prediction
FROM ${scored_rows}
