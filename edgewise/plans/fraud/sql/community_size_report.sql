WITH r AS {{propagate_risk_detail}},
s AS (SELECT entity_id, count(*) AS size, count(*) FILTER (WHERE fraud_risk = 1) AS risky FROM r GROUP BY entity_id)
SELECT CASE WHEN size = 1 THEN ' 1' WHEN size = 2 THEN ' 2' WHEN size = 3 THEN ' 3'
            WHEN size <= 10 THEN ' 4-10' WHEN size <= 50 THEN '11-50' ELSE '>50' END AS component_size,
       count(*) AS number_of_components,
       sum(size)::BIGINT AS total_user_count,
       sum(risky)::BIGINT AS fraud_user_count
FROM s GROUP BY 1 ORDER BY 1
