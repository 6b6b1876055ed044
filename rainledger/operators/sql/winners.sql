SELECT *
FROM observation_updates
WHERE change_type IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY station, date, element ORDER BY issued_at DESC, update_id DESC) = 1
