SELECT * FROM (
    SELECT
        source, user_id, merchant_id, coupon_id, discount_spec, raw_distance AS distance,
        received_ymd AS date_received, used_ymd AS date_used,
        unnest([
            if(discount_spec IS NOT NULL AND discount_rate IS NULL, 'bad_discount', NULL),
            if(received_ymd IS NOT NULL AND r.date_received IS NULL, 'bad_date_received', NULL),
            if(used_ymd IS NOT NULL AND r.date_used IS NULL, 'bad_date_used', NULL),
            if(received_ymd IS NOT NULL AND coupon_id IS NULL, 'missing_coupon', NULL)
        ]) AS problem
    FROM cleaned_rows r
)
WHERE problem IS NOT NULL
