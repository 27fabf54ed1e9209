SELECT
    row_no, user_id, coupon_id, date_received, h_user_received,
    1 / (1 + exp(-sum(leaf ORDER BY tree_no))) AS prob
FROM reached_leaves
WHERE fold = 'test'
GROUP BY ALL
