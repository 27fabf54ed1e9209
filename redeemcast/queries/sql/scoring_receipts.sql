SELECT * FROM cleaned_rows
WHERE source = 'scoring' AND coupon_id IS NOT NULL AND date_received IS NOT NULL
