SELECT
    fold, feature_name, count(*) AS receipts, count(*) - count(value) AS null_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM feature_values
GROUP BY fold, feature_name
