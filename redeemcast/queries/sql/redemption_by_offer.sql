SELECT
    is_threshold, min_spend, distance,
    count(*) AS received, count(DISTINCT user_id) AS users, sum(label)::BIGINT AS redeemed,
    redeemed / received AS redeemed_share, avg(gap_days) FILTER (label = 1) AS gap_mean
FROM receipts
GROUP BY is_threshold, min_spend, distance
