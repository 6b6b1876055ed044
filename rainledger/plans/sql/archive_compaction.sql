-- Remaining ties are settled by the flags and the time, only so that the choice is repeatable.
SELECT station, date, element, value, mflag, qflag, sflag, obstime,
       count(*) OVER same_key AS n_rows, count(DISTINCT value) OVER same_key AS n_values
FROM observations
WINDOW same_key AS (PARTITION BY station, date, element)
QUALIFY row_number() OVER (
    same_key ORDER BY value IS NULL, qflag IS NOT NULL, value DESC, mflag DESC NULLS LAST,
                      qflag DESC NULLS LAST, sflag DESC NULLS LAST, obstime DESC NULLS LAST) = 1
