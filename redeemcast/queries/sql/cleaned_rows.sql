-- Every row of both logs, with its raw values and its cleaned ones.
WITH raw AS (
    SELECT 'labelled' AS source, * FROM coupon_log
    UNION ALL BY NAME
    SELECT 'scoring' AS source, * FROM scoring_log
),
parsed AS (
    SELECT
        source, user_id, merchant_id, coupon_id, discount_spec,
        distance AS raw_distance, date_received AS received_ymd, date_used AS used_ymd,
        CASE WHEN date_received BETWEEN 10000000 AND 99999999
            THEN try_strptime(date_received::VARCHAR, '%Y%m%d')::DATE END AS received_on,
        CASE WHEN date_used BETWEEN 10000000 AND 99999999
            THEN try_strptime(date_used::VARCHAR, '%Y%m%d')::DATE END AS used_on,
        trim(discount_spec, ' ') AS spec,
        CASE WHEN regexp_full_match(spec, '[0-9]{1,9}:[0-9]+(\.[0-9]+)?')
            THEN nullif(split_part(spec, ':', 1)::INTEGER, 0) END AS spend
    FROM raw
)
SELECT
    source, user_id, merchant_id, coupon_id, discount_spec, raw_distance, received_ymd, used_ymd,
    received_on AS date_received,
    used_on AS date_used,
    coalesce(raw_distance, -1) AS distance,
    coalesce(contains(discount_spec, ':'), false)::INTEGER AS is_threshold,
    CASE
        WHEN spend IS NOT NULL THEN (spend - split_part(spec, ':', 2)::DOUBLE) / spend
        WHEN regexp_full_match(spec, '[0-9]+(\.[0-9]+)?') THEN spec::DOUBLE
    END AS discount_rate,
    coalesce(spend, -1) AS min_spend,
    (coalesce(raw_distance, -1) = -1)::INTEGER AS distance_unknown,
    (used_on - received_on)::INTEGER AS gap_days,
    coalesce(used_on - received_on <= 15, false)::INTEGER AS label
FROM parsed
