SELECT
    run_name,
    sum(label)::BIGINT AS positives,
    sum(1 - label)::BIGINT AS negatives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc,
    avg((prob - label) ** 2) AS mean_squared_error
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY run_name ORDER BY prob)
            + (count(*) OVER (PARTITION BY run_name, prob) - 1) / 2 AS mid_rank
    FROM usable_scores
)
GROUP BY run_name
