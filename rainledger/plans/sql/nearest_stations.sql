WITH placed AS ${positions}
SELECT * FROM ${five_nearest}
