SELECT * FROM coupon_rank_sums WHERE auc IS NOT NULL
