-- Per fit and penalty in a table named fit_rows, the penalised least-squares coefficients by
-- Cramer's rule. The column constant is 1 for a fit with an intercept, and 0 for one without.
WITH equations AS (
    SELECT fit, penalty, count(*) AS n_fitted, any_value(constant) / (1 + penalty) AS k,
           avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my,
           avg(x1 * x1) + penalty - k * m1 * m1 AS a, avg(x1 * x2) - k * m1 * m2 AS b,
           avg(x1 * x3) - k * m1 * m3 AS c, avg(x2 * x2) + penalty - k * m2 * m2 AS d,
           avg(x2 * x3) - k * m2 * m3 AS e, avg(x3 * x3) + penalty - k * m3 * m3 AS f,
           avg(x1 * y) - k * m1 * my AS r1, avg(x2 * y) - k * m2 * my AS r2,
           avg(x3 * y) - k * m3 * my AS r3
    FROM fit_rows
    GROUP BY fit, penalty
)
SELECT fit, penalty, n_fitted,
       (r1 * (d * f - e * e) + r2 * (c * e - b * f) + r3 * (b * e - c * d)) / det AS w_year,
       (r1 * (c * e - b * f) + r2 * (a * f - c * c) + r3 * (b * c - a * e)) / det AS w_latitude,
       (r1 * (b * e - c * d) + r2 * (b * c - a * e) + r3 * (a * d - b * b)) / det AS w_longitude,
       k * (my - m1 * w_year - m2 * w_latitude - m3 * w_longitude) AS intercept
FROM (SELECT *, a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d) AS det
      FROM equations)
WHERE det > 1e-13 * a * d * f
