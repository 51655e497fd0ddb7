WITH r AS {{propagate_risk_detail}},
t AS {{latest_transfers}},
j AS (
    SELECT t.amount,
           coalesce(s.flagged, false) AS sf, coalesce(s.at_risk, false) AS sr,
           coalesce(x.flagged, false) AS rf, coalesce(x.at_risk, false) AS rr
    FROM t LEFT JOIN r s ON s.account_id = t.sender_id LEFT JOIN r x ON x.account_id = t.receiver_id
    WHERE t.amount IS NOT NULL),
agg AS (
    SELECT sum(amount) FILTER (WHERE sf <> rf) AS total,
           sum(amount) FILTER (WHERE sf <> rf AND CASE WHEN sf THEN rr ELSE sr END) AS part
    FROM j)
SELECT CASE WHEN total <> 0 THEN round(coalesce(part, 0)::DOUBLE / total::DOUBLE, 3) END AS share FROM agg
