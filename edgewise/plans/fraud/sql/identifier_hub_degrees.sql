SELECT identifier_id, count(DISTINCT account_id) AS in_degree
FROM identifier_links
GROUP BY identifier_id
HAVING count(DISTINCT account_id) > 10
