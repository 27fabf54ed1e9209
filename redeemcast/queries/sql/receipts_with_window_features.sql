SELECT
    *,
    1 AS constant_one,
    count(*) OVER by_user AS w_user_received,
    count(*) OVER by_user AS w_user_received_dup,
    (date_received = min(date_received) OVER by_user)::INTEGER AS w_user_is_first,
    (date_received = max(date_received) OVER by_user)::INTEGER AS w_user_is_last,
    (sum(1 - is_threshold) OVER by_user)::BIGINT AS w_user_plain,
    (sum(is_threshold) OVER by_user)::BIGINT AS w_user_threshold,
    w_user_plain / w_user_received AS w_user_plain_share,
    w_user_threshold / w_user_received AS w_user_threshold_share,
    count(*) OVER by_merchant AS w_merchant_received,
    (sum(1 - is_threshold) OVER by_merchant)::BIGINT AS w_merchant_plain,
    (sum(is_threshold) OVER by_merchant)::BIGINT AS w_merchant_threshold,
    w_merchant_plain / w_merchant_received AS w_merchant_plain_share,
    w_merchant_threshold / w_merchant_received AS w_merchant_threshold_share,
    count(*) OVER by_coupon AS w_coupon_received,
    count(DISTINCT user_id) OVER by_coupon AS w_coupon_users,
    count(DISTINCT merchant_id) OVER by_coupon AS w_coupon_merchants,
    count(discount_rate) OVER by_rate AS w_rate_received,
    if(discount_rate IS NULL, 0, count(DISTINCT coupon_id) OVER by_rate) AS w_rate_coupons,
    if(discount_rate IS NULL, 0, count(DISTINCT merchant_id) OVER by_rate) AS w_rate_merchants,
    count(*) OVER by_visit AS w_user_merchant_received,
    (date_received = min(date_received) OVER by_visit)::INTEGER AS w_user_merchant_is_first,
    (date_received = max(date_received) OVER by_visit)::INTEGER AS w_user_merchant_is_last,
    (sum(1 - is_threshold) OVER by_visit)::BIGINT AS w_user_merchant_plain,
    (sum(is_threshold) OVER by_visit)::BIGINT AS w_user_merchant_threshold,
    w_user_merchant_plain / w_user_merchant_received AS w_user_merchant_plain_share,
    w_user_merchant_threshold / w_user_merchant_received AS w_user_merchant_threshold_share,
    count(*) OVER by_user_coupon AS w_user_coupon_received,
    count(*) OVER by_user_coupon AS w_user_coupon_received_dup,
    (date_received = min(date_received) OVER by_user_coupon)::INTEGER AS w_user_coupon_is_first,
    (date_received = max(date_received) OVER by_user_coupon)::INTEGER AS w_user_coupon_is_last,
    count(discount_rate) OVER by_user_rate AS w_user_rate_received,
    if(discount_rate IS NULL, 0, count(DISTINCT coupon_id) OVER by_user_rate)
        AS w_user_rate_coupons,
    count(*) OVER (PARTITION BY fold, user_id, date_received) AS w_user_day_received,
    count(*) OVER (PARTITION BY fold, user_id, coupon_id, date_received)
        AS w_user_coupon_day_received,
    (w_user_coupon_day_received > 1)::INTEGER AS w_user_coupon_day_repeat,
    month(date_received)::INTEGER AS received_month,
    (isodow(date_received) - 1)::INTEGER AS weekday,
    (isodow(date_received) >= 6)::INTEGER AS is_weekend,
    (isodow(date_received) = 1)::INTEGER AS weekday_0,
    (isodow(date_received) = 2)::INTEGER AS weekday_1,
    (isodow(date_received) = 3)::INTEGER AS weekday_2,
    (isodow(date_received) = 4)::INTEGER AS weekday_3,
    (isodow(date_received) = 5)::INTEGER AS weekday_4,
    (isodow(date_received) = 6)::INTEGER AS weekday_5,
    (isodow(date_received) = 7)::INTEGER AS weekday_6
FROM label_receipts
WINDOW
    by_user AS (PARTITION BY fold, user_id),
    by_merchant AS (PARTITION BY fold, merchant_id),
    by_coupon AS (PARTITION BY fold, coupon_id),
    by_rate AS (PARTITION BY fold, discount_rate),
    by_visit AS (PARTITION BY fold, user_id, merchant_id),
    by_user_coupon AS (PARTITION BY fold, user_id, coupon_id),
    by_user_rate AS (PARTITION BY fold, user_id, discount_rate)
