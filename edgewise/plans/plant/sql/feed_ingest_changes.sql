-- What each feed row did to its edge, given the row of that edge loaded before it.
WITH seen AS (
    SELECT *, row_number() OVER edge AS nth, lag(throughput_rate) OVER edge AS before,
           src_machine_id IN (SELECT machine_id FROM machines) AND dst_machine_id IN (SELECT machine_id FROM machines) AS known
    FROM feeds
    WINDOW edge AS (PARTITION BY src_machine_id, dst_machine_id, relationship_type ORDER BY load_seq)
)
SELECT load_seq, src_machine_id, dst_machine_id, relationship_type,
       CASE WHEN NOT known THEN 'skipped' WHEN nth = 1 THEN 'created'
            WHEN before IS NOT DISTINCT FROM throughput_rate THEN 'unchanged' ELSE 'updated' END AS action,
       CASE WHEN known THEN before END AS old_rate, throughput_rate AS new_rate
FROM seen
