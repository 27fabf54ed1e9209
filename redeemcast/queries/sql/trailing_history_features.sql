WITH days AS (
    SELECT DISTINCT user_id, merchant_id, date_received AS today FROM receipts
),
user_days AS (
    SELECT
        d.user_id, d.merchant_id, today,
        count(*) AS received,
        count(*) FILTER (label = 1 AND date_used < today) AS redeemed,
        count(*) FILTER (r.merchant_id = d.merchant_id) AS received_here,
        count(*) FILTER (r.merchant_id = d.merchant_id AND label = 1 AND date_used < today)
            AS redeemed_here
    FROM days d
    JOIN receipts r ON r.user_id = d.user_id AND today - r.date_received BETWEEN 1 AND 75
    GROUP BY ALL
),
merchant_days AS (
    SELECT
        d.merchant_id, today,
        sum(copies)::BIGINT AS received,
        sum(if(label = 1 AND date_used < today, copies, 0))::BIGINT AS redeemed
    FROM (SELECT DISTINCT merchant_id, today FROM days) d
    JOIN (
        SELECT merchant_id, date_received, date_used, label, count(*) AS copies
        FROM receipts GROUP BY ALL
    ) r ON r.merchant_id = d.merchant_id AND today - r.date_received BETWEEN 1 AND 75
    GROUP BY ALL
)
SELECT
    r.user_id, r.merchant_id, r.coupon_id, r.date_received,
    coalesce(u.received, 0) AS user_received,
    coalesce(u.redeemed, 0) AS user_redeemed,
    coalesce(m.received, 0) AS merchant_received,
    coalesce(m.redeemed, 0) AS merchant_redeemed,
    coalesce(u.received_here, 0) AS user_merchant_received,
    coalesce(u.redeemed_here, 0) AS user_merchant_redeemed
FROM receipts r
LEFT JOIN user_days u
    ON u.user_id = r.user_id AND u.merchant_id = r.merchant_id AND u.today = r.date_received
LEFT JOIN merchant_days m ON m.merchant_id = r.merchant_id AND m.today = r.date_received
