SELECT
    run_name, coupon_id,
    row_number() OVER (PARTITION BY run_name, coupon_id ORDER BY prob DESC, user_id)::INTEGER
        AS place,
    user_id, prob
FROM (
    SELECT run_name, coupon_id, user_id, max(prob) AS prob
    FROM holdout_scores WHERE isfinite(prob) GROUP BY ALL
)
QUALIFY place <= 10
