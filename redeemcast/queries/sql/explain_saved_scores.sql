WITH walk_ends AS MATERIALIZED (SELECT * FROM reached_leaves WHERE fold = 'test'),
visits AS MATERIALIZED (
    SELECT
        row_no, tree_no, leaf,
        unnest([node_no >> up FOR up IN range(length(bin(node_no)))]) AS visited
    FROM walk_ends
),
means AS (SELECT tree_no, visited, avg(leaf) AS mean FROM visits GROUP BY ALL),
steps AS (
    SELECT child.tree_no, child.visited, feature_name, child.mean - parent.mean AS credit
    FROM means child
    JOIN means parent ON parent.tree_no = child.tree_no AND parent.visited = child.visited // 2
    JOIN tree_nodes split ON split.tree_no = parent.tree_no AND split.node_no = parent.visited
),
credits AS (
    SELECT row_no, feature_name, sum(credit) AS credit
    FROM visits JOIN steps USING (tree_no, visited)
    GROUP BY ALL
),
margins AS (
    SELECT row_no, user_id, coupon_id, date_received, sum(leaf ORDER BY tree_no) AS log_odds
    FROM walk_ends
    GROUP BY ALL
),
offered AS (
    SELECT row_no, unnest((SELECT list(DISTINCT feature_name) FROM feature_values)) AS feature_name
    FROM margins
),
effects AS (
    SELECT row_no, feature_name, coalesce(credit, 0) AS effect
    FROM offered LEFT JOIN credits USING (row_no, feature_name)
),
ranked AS (
    SELECT
        row_no,
        list({'name': feature_name, 'effect': effect}
            ORDER BY round(abs(effect), 9) DESC, feature_name) AS top
    FROM effects
    GROUP BY row_no
)
SELECT
    user_id, coupon_id, date_received, log_odds, avg(log_odds) OVER () AS baseline,
    top[1].name AS feature_1, top[1].effect AS effect_1,
    top[2].name AS feature_2, top[2].effect AS effect_2,
    top[3].name AS feature_3, top[3].effect AS effect_3
FROM margins JOIN ranked USING (row_no)
