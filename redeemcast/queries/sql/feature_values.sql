-- The matrices of the three main folds, with one row per receipt and feature.
SELECT fold, label, feature_name, value::DOUBLE AS value
FROM (
    SELECT * EXCLUDE (label_start, user_id, coupon_id, date_received)
    FROM flat_matrices
    WHERE fold IN ('train', 'validate', 'test')
) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (fold, label))))
