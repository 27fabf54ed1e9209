WITH errors AS (
    SELECT tree_no, favg((1 / (1 + exp(-margin)) - label) ** 2) AS mean_squared_error
    FROM (
        SELECT tree_no, label, sum(leaf) OVER (PARTITION BY row_no ORDER BY tree_no) AS margin
        FROM reached_leaves
        WHERE fold = 'validate' AND tree_no IS NOT NULL
    )
    GROUP BY tree_no
),
records AS (
    SELECT
        *,
        first(tree_no ORDER BY mean_squared_error, tree_no) OVER (ORDER BY tree_no) AS best_so_far
    FROM errors
),
waits AS (
    SELECT *, row_number() OVER (PARTITION BY best_so_far ORDER BY tree_no) - 1 AS waited
    FROM records
)
SELECT tree_no, mean_squared_error, (tree_no = max(best_so_far) OVER ())::INTEGER AS is_best
FROM waits
WHERE tree_no <= ALL (SELECT tree_no FROM waits WHERE waited = 5)
