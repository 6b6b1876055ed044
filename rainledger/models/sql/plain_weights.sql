WITH fit_rows AS (
    SELECT *, 0 AS fit, 0 AS penalty, 0 AS constant FROM ${plain_examples} WHERE is_train
)
SELECT * FROM ${linear_fits}
