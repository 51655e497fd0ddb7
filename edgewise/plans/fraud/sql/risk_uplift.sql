WITH r AS {{propagate_risk_detail}},
c AS (
    SELECT count(*) FILTER (WHERE flagged) AS flagged_users,
           count(*) FILTER (WHERE fraud_risk = 1) AS at_risk_users,
           count(*) FILTER (WHERE fraud_risk = 1 AND NOT flagged) AS new_risk_users
    FROM r)
SELECT flagged_users, at_risk_users, new_risk_users,
       CASE WHEN flagged_users > 0 THEN round(new_risk_users::DOUBLE / flagged_users, 3) END AS uplift
FROM c
