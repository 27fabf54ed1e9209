WITH highest AS (
    SELECT run_name, user_id, coupon_id, date_received, max(prob) AS prob
    FROM holdout_scores
    WHERE isfinite(prob)
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        (rank() OVER by_score - 1 + count(*) OVER by_score) / 2
            / count(*) OVER (PARTITION BY run_name, coupon_id) AS standing
    FROM highest
    WINDOW by_score AS (PARTITION BY run_name, coupon_id ORDER BY prob)
)
SELECT user_id, coupon_id, date_received, count(*) AS runs, avg(standing) AS score
FROM placed
GROUP BY ALL
