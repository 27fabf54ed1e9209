SELECT
    user_id, coupon_id, date_received AS received_ymd,
    CASE WHEN date_used BETWEEN 10000000 AND 99999999
        THEN try_strptime(date_used::VARCHAR, '%Y%m%d')::DATE END AS bought_on
FROM standing_reports
