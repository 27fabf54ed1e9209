SELECT user_id, merchant_id, coupon_id, discount_spec, discount_rate FROM labelled_rows
