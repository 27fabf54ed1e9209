SELECT
    numbers[1] AS user_id, numbers[2] AS merchant_id, numbers[3] AS coupon_id,
    fields[4] AS discount_spec, numbers[5]::INTEGER AS distance,
    numbers[6]::INTEGER AS date_received, numbers[7]::INTEGER AS date_used
FROM parsed_lines
WHERE layout = 'labelled' AND reason IS NULL
