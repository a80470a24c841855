-- Every node that each scorable row of `candidates` visits in each tree, and how it got there.
WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(left_child, 1) - 1 AS node, unnest(left_child) AS low,
           unnest(right_child) AS high, unnest(split_feature) AS tested, unnest(threshold) AS bound,
           unnest(fraud_prob) AS prob
    FROM forest_trees
),
steps AS (
    SELECT seq, features, nodes.*, NULL::INT AS credited, 0::DOUBLE AS credit
    FROM ${encoded_rows} JOIN nodes ON node = 0 AND features IS NOT NULL
    UNION ALL
    SELECT seq, features, child.*, parent.tested, child.prob - parent.prob
    FROM steps parent
    JOIN nodes child ON child.tree_id = parent.tree_id
        AND child.node = if(features[parent.tested + 1] <= parent.bound, parent.low, parent.high)
)
SELECT seq, node = 0 AS is_root, low < 0 AS is_leaf, prob, credited, credit FROM steps
