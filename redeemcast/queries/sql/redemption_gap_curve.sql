SELECT
    is_threshold, horizon_days, count(*) AS received,
    count(*) FILTER (gap_days <= horizon_days) AS redeemed, redeemed / received AS redeemed_share
FROM (SELECT is_threshold, gap_days, unnest(range(31))::INTEGER AS horizon_days FROM receipts)
GROUP BY is_threshold, horizon_days
