SELECT user_id, coupon_id, date_received, prob FROM ensemble_scores
