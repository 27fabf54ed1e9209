SELECT
    user_id, merchant_id, coupon_id, date_received, weekday, is_weekend, weekday_0, weekday_1,
    weekday_2, weekday_3, weekday_4, weekday_5, weekday_6
FROM receipts_with_window_features
WHERE fold = 'train'
