SELECT
    merchant_id, count(known) AS known_distances, count(*) - count(known) AS unknown_distances,
    min(known) AS distance_min, max(known) AS distance_max, avg(known) AS distance_mean,
    median(known::DOUBLE) AS distance_median
FROM (SELECT *, nullif(distance, -1) AS known FROM history_receipts)
WHERE fold = 'train' AND label = 1
GROUP BY merchant_id
