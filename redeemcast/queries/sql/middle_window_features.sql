WITH users AS (
    SELECT
        fold, user_id, count(*) AS purchases, count(coupon_id) AS with_coupon,
        count(DISTINCT merchant_id) AS merchants, max(date_used) AS latest
    FROM middle_window GROUP BY ALL
),
merchants AS (
    SELECT
        fold, merchant_id, count(*) AS purchases, count(coupon_id) AS with_coupon,
        count(DISTINCT user_id) AS buyers
    FROM middle_window GROUP BY ALL
),
coupons AS (
    SELECT fold, coupon_id, count(*) AS purchases FROM middle_window GROUP BY ALL
),
visits AS (
    SELECT
        fold, user_id, merchant_id, count(*) AS purchases, count(coupon_id) AS with_coupon,
        max(date_used) AS latest
    FROM middle_window GROUP BY ALL
)
SELECT
    r.* EXCLUDE (label_start, merchant_id, received_on, label),
    coalesce(u.purchases, 0) AS m_user_purchases,
    coalesce(u.with_coupon, 0) AS m_user_coupon_purchases,
    coalesce(u.with_coupon / u.purchases, 0) AS m_user_coupon_share,
    coalesce(u.merchants, 0) AS m_user_merchants,
    coalesce(received_on - u.latest, -1)::INTEGER AS m_user_days_since_purchase,
    coalesce(m.purchases, 0) AS m_merchant_purchases,
    coalesce(m.with_coupon, 0) AS m_merchant_coupon_purchases,
    coalesce(m.with_coupon / m.purchases, 0) AS m_merchant_coupon_share,
    coalesce(m.buyers, 0) AS m_merchant_buyers,
    coalesce(c.purchases, 0) AS m_coupon_purchases,
    coalesce(v.purchases, 0) AS m_user_merchant_purchases,
    coalesce(v.with_coupon, 0) AS m_user_merchant_coupon_purchases,
    coalesce(received_on - v.latest, -1)::INTEGER AS m_user_merchant_days_since_purchase,
    label
FROM packed_matrices r
LEFT JOIN users u USING (fold, user_id)
LEFT JOIN merchants m USING (fold, merchant_id)
LEFT JOIN coupons c USING (fold, coupon_id)
LEFT JOIN visits v USING (fold, user_id, merchant_id)
WHERE fold IN ('train', 'validate', 'test')
