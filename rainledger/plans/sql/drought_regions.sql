WITH RECURSIVE dry AS (
    SELECT month, yy * 100 + mm AS label, grid_row, grid_col, grid_row * 144 + grid_col AS cell,
           month::BIGINT * 10368 + cell AS node
    FROM ${rated_months} JOIN ${positions} USING (station)
    GROUP BY month, yy, mm, grid_row, grid_col
    HAVING 2 * count(*) FILTER (is_dry) > count(*)
), links AS (
    SELECT a.node AS origin, b.node AS target
    FROM dry AS a JOIN dry AS b USING (month)
    WHERE abs(a.grid_row - b.grid_row) <= 1 AND abs(a.grid_col - b.grid_col) IN (0, 1, 143)
    UNION ALL
    SELECT a.node, b.node FROM dry AS a JOIN dry AS b USING (cell) WHERE abs(a.month - b.month) = 1
), reached(start, node) AS (
    SELECT origin, origin FROM links GROUP BY origin HAVING min(target) = origin
    UNION
    SELECT start, target FROM reached JOIN links ON origin = node WHERE target > start
)
SELECT min(label) AS first_month, arg_min(cell, node) AS first_cell, max(label) AS last_month,
       count(DISTINCT cell) AS n_cells, count(*) AS n_cell_months
FROM dry JOIN (SELECT node, min(start) AS region FROM reached GROUP BY node) USING (node)
GROUP BY region
