SELECT
    feature_name, count(*) AS importance,
    rank() OVER (ORDER BY count(*) DESC)::INTEGER AS importance_rank
FROM tree_nodes
WHERE feature_name IS NOT NULL
GROUP BY feature_name
