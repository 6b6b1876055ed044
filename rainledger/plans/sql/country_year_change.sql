WITH history AS (SELECT * FROM ${full_name_history} WHERE avg_prcp IS NOT NULL)
SELECT own.country, own.yy, own.avg_prcp,
       own.avg_prcp / nullif(max(other.avg_prcp) FILTER (other.yy = own.yy - 1), 0)
           AS ratio_to_previous,
       avg(other.avg_prcp) FILTER (other.yy BETWEEN own.yy - 4 AND own.yy) AS mean_5y,
       (1 + count(*) FILTER (round(other.avg_prcp, 6) < round(own.avg_prcp, 6)))::INTEGER
           AS dry_rank
FROM history AS own JOIN history AS other USING (country)
GROUP BY own.country, own.yy, own.avg_prcp
