SELECT
    strftime(scored_at, 'base%m_%d_%H_%M') AS output_name, user_id, coupon_id, date_received, prob
FROM holdout_scores
WHERE isfinite(prob)
