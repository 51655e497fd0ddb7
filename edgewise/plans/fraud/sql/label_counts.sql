-- Nodes per label: each account once per distinct label, each identifier once per type-derived label.
SELECT node_label, count(*) AS node_count
FROM (
    SELECT node_label FROM (SELECT DISTINCT account_id, unnest(labels) AS node_label FROM accounts)
    UNION ALL
    SELECT node_label FROM (
        SELECT DISTINCT identifier_id,
               CASE relationship_type WHEN 'HAS_CC' THEN 'Card' WHEN 'USED' THEN 'Device' WHEN 'HAS_IP' THEN 'IP' END AS node_label
        FROM identifier_links)
    WHERE node_label IS NOT NULL
)
GROUP BY node_label
