SELECT
    merchant_id,
    coalesce(list_min(distances), -1)::INTEGER AS distance_min,
    coalesce(list_max(distances), -1)::INTEGER AS distance_max,
    coalesce(list_avg(distances), -1) AS distance_mean
FROM redeemed_distances
