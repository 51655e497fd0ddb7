WITH e AS (SELECT * FROM {{fastrp_embeddings}} WHERE node_id IN (SELECT machine_id FROM machines)),
pairs AS (
    SELECT a.node_id AS node1, b.node_id AS node2,
           CASE WHEN list_dot_product(a.embedding, a.embedding) > 0 AND list_dot_product(b.embedding, b.embedding) > 0
                THEN round(list_cosine_similarity(a.embedding, b.embedding), 6) ELSE 0 END AS similarity
    FROM e a JOIN e b ON a.node_id <> b.node_id)
SELECT node1, node2, similarity FROM pairs
QUALIFY row_number() OVER (PARTITION BY node1 ORDER BY similarity DESC, node2) <= 5
