-- The AUC of each run and coupon by the rank-sum formula; null without both classes.
SELECT
    run_name, coupon_id,
    sum(label)::BIGINT AS positives,
    sum(1 - label)::BIGINT AS negatives,
    (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY run_name, coupon_id ORDER BY prob)
            + (count(*) OVER (PARTITION BY run_name, coupon_id, prob) - 1) / 2 AS mid_rank
    FROM usable_scores
)
GROUP BY run_name, coupon_id
