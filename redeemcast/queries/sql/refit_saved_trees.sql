-- Every training receipt walks every tree, and then the trees' leaves are fitted one after another.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM flat_matrices WHERE fold IN ('train', 'validate')
),
cells AS MATERIALIZED (
    SELECT row_no, feature_name, value::DOUBLE AS value
    FROM (
        SELECT * EXCLUDE (fold, label_start, user_id, coupon_id, date_received, label)
        FROM numbered
    ) UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (row_no))))
),
nodes AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY tree_no) AS turn FROM tree_nodes),
walk AS MATERIALIZED (
    SELECT row_no, unnest((SELECT list(DISTINCT turn) FROM nodes)) AS turn, 1::BIGINT AS node_no
    FROM numbered
    UNION ALL
    SELECT row_no, turn, 2 * node_no + if(coalesce(value < node_value, null_goes_left), 0, 1)
    FROM walk JOIN nodes USING (turn, node_no) LEFT JOIN cells USING (row_no, feature_name)
    WHERE feature_name IS NOT NULL
),
leaves AS MATERIALIZED (
    SELECT row_no, turn, node_no AS leaf_no FROM walk JOIN nodes USING (turn, node_no)
    WHERE feature_name IS NULL
),
fitted AS (
    SELECT row_no, label, 0::BIGINT AS turn, 0::DOUBLE AS earlier, 0::DOUBLE AS p, 0::DOUBLE AS leaf
    FROM numbered
    UNION ALL
    SELECT
        row_no, label, turn, earlier, p,
        if(leaf_no IS NULL, 0, 0.05 * sum(label - p) OVER alike / (sum(p * (1 - p)) OVER alike + 1))
    FROM (
        SELECT
            row_no, label, turn + 1 AS turn, fitted.earlier + leaf AS earlier,
            1 / (1 + exp(-(fitted.earlier + leaf))) AS p
        FROM fitted
        WHERE turn < (SELECT max(turn) FROM nodes)
    )
    LEFT JOIN leaves USING (row_no, turn)
    WINDOW alike AS (PARTITION BY leaf_no)
),
reached AS (
    SELECT turn, node_no, count(*) AS receipts, sum(p * (1 - p)) AS cover, min(leaf) AS leaf
    FROM walk JOIN fitted USING (row_no, turn)
    GROUP BY turn, node_no
)
SELECT
    tree_no, node_no, feature_name,
    if(feature_name IS NULL, coalesce(leaf, 0), node_value) AS node_value, null_goes_left,
    coalesce(receipts, 0) AS receipts, coalesce(cover, 0) AS cover
FROM nodes LEFT JOIN reached USING (turn, node_no)
