WITH changes AS (
    SELECT DISTINCT update_id, change_type, date, left(station, 2) AS code,
           make_timestamp(epoch_us(issued_at))::DATE AS issue_day
    FROM observation_updates
)
SELECT issue_day, code, count(*) AS n_changes,
       count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(*) FILTER (change_type = 'insert' AND issue_day - day > 7) AS n_late,
       (max(issue_day - day) FILTER (change_type = 'insert'))::INTEGER AS max_lag_days
FROM changes LEFT JOIN ${real_dates} USING (date)
GROUP BY issue_day, code
