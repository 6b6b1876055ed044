WITH fit_rows AS (
    SELECT *, 0 AS fit, 10 AS penalty, 1 AS constant FROM ${ridge_examples} WHERE is_train
)
SELECT * FROM ${linear_fits}
