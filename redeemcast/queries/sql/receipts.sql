SELECT * FROM labelled_rows WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
