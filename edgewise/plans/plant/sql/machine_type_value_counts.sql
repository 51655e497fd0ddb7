SELECT lower(regexp_replace(machine_type, '^\s+|\s+$', '', 'g')) AS machine_type, count(DISTINCT machine_id) AS machine_count
FROM machines WHERE machine_type IS NOT NULL
GROUP BY 1 ORDER BY machine_count DESC, machine_type
