SELECT station, yy, mm, month, total, avg(total) OVER years AS normal,
       (count(*) OVER years)::INTEGER AS n_years,
       4 * total * count(*) OVER years < 3 * sum(total) OVER years AS is_dry
FROM ${month_totals}
WINDOW years AS (PARTITION BY station, mm)
QUALIFY n_years >= 5
