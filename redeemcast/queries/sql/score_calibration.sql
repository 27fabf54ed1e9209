SELECT
    run_name, least(greatest(floor(prob * 10), 0), 9)::INTEGER AS band,
    count(*) AS receipts, sum(label)::BIGINT AS positives,
    avg(label) AS redeemed_share, avg(prob) AS mean_prob
FROM usable_scores
GROUP BY run_name, band
