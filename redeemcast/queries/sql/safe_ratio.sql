SELECT
    merchant_id,
    count(date_used) AS purchases,
    count(date_used) FILTER (coupon_id IS NOT NULL) AS coupon_purchases,
    if(purchases = 0, 0, coupon_purchases / purchases) AS coupon_share
FROM labelled_rows
GROUP BY merchant_id
