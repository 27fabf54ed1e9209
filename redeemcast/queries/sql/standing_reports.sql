SELECT * FROM log_updates
WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, coupon_id, date_received ORDER BY sent_at DESC, update_id DESC
) = 1
