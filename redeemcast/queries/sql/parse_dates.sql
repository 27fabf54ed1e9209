SELECT
    user_id, merchant_id, coupon_id, received_ymd AS date_received, used_ymd AS date_used,
    r.date_received AS received, r.date_used AS used
FROM labelled_rows r
