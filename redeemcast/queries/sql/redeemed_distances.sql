-- The distances of each merchant's redemptions, or null if one of them is unknown.
SELECT
    merchant_id,
    CASE WHEN count(*) FILTER (label = 1 AND distance = -1) = 0
        THEN list(distance::DOUBLE) FILTER (label = 1) END AS distances
FROM receipts
GROUP BY merchant_id
