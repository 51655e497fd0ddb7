-- Median reading per machine and type against the plant's, in median absolute differences.
WITH own AS (
    SELECT machine_id, lower(regexp_replace(reading_type, '^\s+|\s+$', '', 'g')) AS kind, median(reading_value) AS machine_median
    FROM {{merge_reading_edges}}
    WHERE reading_value IS NOT NULL AND NOT isnan(reading_value) AND machine_id IN (SELECT machine_id FROM machines)
    GROUP BY ALL
), plant AS (SELECT kind, median(machine_median) AS plant_median FROM own GROUP BY kind
), spread AS (SELECT kind, median(abs(machine_median - plant_median)) AS spread FROM own JOIN plant USING (kind) GROUP BY kind)
SELECT machine_id, kind AS reading_type, machine_median, plant_median,
       CASE WHEN spread <> 0 THEN (machine_median - plant_median) / spread END AS deviation
FROM own JOIN plant USING (kind) JOIN spread USING (kind)
