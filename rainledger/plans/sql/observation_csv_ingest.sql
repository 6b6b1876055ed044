SELECT line_id, station, date, element, value, mflag, qflag, sflag, obstime,
       floor(date / 10000)::INTEGER AS yy
FROM ${checked_lines}
WHERE verdict = 'readable'
