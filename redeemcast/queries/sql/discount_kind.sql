SELECT user_id, merchant_id, coupon_id, discount_spec, is_threshold FROM labelled_rows
