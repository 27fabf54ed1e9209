SELECT
    user_id, merchant_id, coupon_id, date_received,
    (weekday = 0)::INTEGER AS weekday_0,
    (weekday = 1)::INTEGER AS weekday_1,
    (weekday = 2)::INTEGER AS weekday_2,
    (weekday = 3)::INTEGER AS weekday_3,
    (weekday = 4)::INTEGER AS weekday_4,
    (weekday = 5)::INTEGER AS weekday_5,
    (weekday = 6)::INTEGER AS weekday_6
FROM weekday_flags
