WITH outcomes AS (
    SELECT
        unnest(['all', if(h_user_received > 0, 'seen_user', 'new_user')]) AS segment,
        s.coupon_id, prob,
        coalesce(bought_on - strptime(date_received::VARCHAR, '%Y%m%d')::DATE <= 15, false)::INTEGER
            AS label
    FROM ensemble_scores s
    LEFT JOIN reported_purchases p
        ON p.user_id = s.user_id AND p.coupon_id = s.coupon_id AND received_ymd = date_received
),
aucs AS (
    SELECT
        segment, coupon_id,
        sum(label)::BIGINT AS positives,
        sum(1 - label)::BIGINT AS negatives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS auc
    FROM (
        SELECT
            *,
            rank() OVER (PARTITION BY segment, coupon_id ORDER BY prob)
                + (count(*) OVER (PARTITION BY segment, coupon_id, prob) - 1) / 2 AS mid_rank
        FROM outcomes
    )
    GROUP BY segment, coupon_id
)
SELECT
    segment,
    coalesce(sum(positives + negatives), 0)::BIGINT AS receipts,
    coalesce(sum(positives), 0)::BIGINT AS positives,
    count(auc) AS coupons,
    avg(auc) AS mean_auc
FROM (VALUES ('all'), ('seen_user'), ('new_user')) AS segments (segment)
LEFT JOIN aucs USING (segment)
GROUP BY segment
