WITH names AS (
    SELECT feature_name
    FROM (
        SELECT count(COLUMNS(
            * EXCLUDE (fold, label_start, user_id, coupon_id, date_received, label)
        ))
        FROM flat_matrices
    ) UNPIVOT (present FOR feature_name IN (COLUMNS(*)))
)
SELECT
    feature_name,
    count(value) AS receipts,
    avg(value) FILTER (label = 1) AS mean_redeemed,
    avg(value) FILTER (label = 0) AS mean_unredeemed,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
        THEN corr(value, label) END AS correlation
FROM names
LEFT JOIN (SELECT * FROM feature_values WHERE fold <> 'test') USING (feature_name)
GROUP BY feature_name
