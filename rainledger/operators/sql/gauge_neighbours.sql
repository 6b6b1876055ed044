WITH placed AS (SELECT * FROM ${positions} WHERE station IN (SELECT station FROM ${daily_amounts}))
SELECT * FROM ${five_nearest}
