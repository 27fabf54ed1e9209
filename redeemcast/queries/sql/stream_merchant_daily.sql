SELECT
    merchant_id, date_received, count(*) AS received,
    sum(is_threshold)::BIGINT AS threshold_received, sum(label)::BIGINT AS redeemed,
    avg(label) AS redeemed_share
FROM receipts
GROUP BY merchant_id, date_received
