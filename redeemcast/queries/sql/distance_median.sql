SELECT merchant_id, coalesce(list_median(distances), -1) AS distance_median
FROM redeemed_distances
