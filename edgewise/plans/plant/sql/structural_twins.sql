SELECT node1, node2, similarity FROM {{machine_knn}} ORDER BY similarity DESC, node1, node2 LIMIT 10
