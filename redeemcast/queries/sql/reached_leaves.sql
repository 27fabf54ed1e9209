-- What each tree adds for each validate and test receipt, found by walking it from the root.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM flat_matrices WHERE fold IN ('validate', 'test')
),
cells AS MATERIALIZED (
    SELECT row_no, feature_name, value::DOUBLE AS value
    FROM (
        SELECT * EXCLUDE (fold, label_start, user_id, coupon_id, date_received, label)
        FROM numbered
    ) UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (row_no))))
),
walk AS (
    SELECT
        row_no, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no,
        1::BIGINT AS node_no
    FROM numbered
    UNION ALL
    SELECT row_no, tree_no, 2 * node_no + if(coalesce(value < node_value, null_goes_left), 0, 1)
    FROM walk
    JOIN tree_nodes USING (tree_no, node_no)
    LEFT JOIN cells USING (row_no, feature_name)
    WHERE feature_name IS NOT NULL
)
SELECT
    fold, row_no, user_id, coupon_id, date_received, h_user_received, label, tree_no, node_no,
    coalesce(node_value, 0) AS leaf
FROM numbered
LEFT JOIN walk USING (row_no)
LEFT JOIN tree_nodes USING (tree_no, node_no)
WHERE feature_name IS NULL
