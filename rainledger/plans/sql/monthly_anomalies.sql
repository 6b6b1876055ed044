SELECT station, yy, mm, total, normal,
       100 * total / nullif(normal, 0) AS percent_of_normal, n_years,
       rank() OVER (PARTITION BY station, mm ORDER BY total)::INTEGER AS dry_rank
FROM ${rated_months}
