SELECT station, date, element, update_id, change_type = 'delete' AS deleted,
       if(deleted, NULL, value) AS value, if(deleted, NULL, qflag) AS qflag
FROM ${winners}
