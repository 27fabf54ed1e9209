SELECT
    coupon_id,
    coalesce(min(gap_days) FILTER (label = 1), -1) AS gap_min,
    coalesce(max(gap_days) FILTER (label = 1), -1) AS gap_max,
    coalesce(avg(gap_days) FILTER (label = 1), -1) AS gap_mean,
    coalesce(min(discount_rate) FILTER (label = 1), -1) AS rate_min,
    coalesce(max(discount_rate) FILTER (label = 1), -1) AS rate_max,
    coalesce(avg(discount_rate) FILTER (label = 1), -1) AS rate_mean
FROM receipts
GROUP BY coupon_id
