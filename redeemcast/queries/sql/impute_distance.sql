SELECT
    user_id, merchant_id, coupon_id,
    raw_distance AS distance, r.distance AS imputed, distance_unknown
FROM labelled_rows r
