SELECT
    merchant_id, count(date_used) AS used, sum(label)::BIGINT AS redeemed,
    sum(is_threshold)::BIGINT AS threshold_received
FROM receipts
GROUP BY merchant_id
