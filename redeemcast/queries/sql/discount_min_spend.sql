SELECT user_id, merchant_id, coupon_id, discount_spec, min_spend FROM labelled_rows
