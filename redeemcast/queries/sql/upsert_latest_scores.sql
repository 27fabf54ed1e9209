SELECT user_id, coupon_id, date_received, prob, run_name
FROM holdout_scores
WHERE isfinite(prob)
QUALIFY row_number() OVER (
    PARTITION BY user_id, coupon_id, date_received ORDER BY scored_at DESC, prob DESC, run_name
) = 1
