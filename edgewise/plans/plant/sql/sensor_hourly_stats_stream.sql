-- Distinct readings, first arrival within a day of the reading, per UTC hour.
SELECT sensor_id, reading_type, date_trunc('hour', reading_ts) AS window_start,
       count(*) AS reading_count, count(reading_value) AS value_count,
       avg(reading_value) AS avg_value, min(reading_value) AS min_value, max(reading_value) AS max_value
FROM {{merge_reading_edges}}
WHERE first_received_ts <= reading_ts + INTERVAL 24 HOURS
GROUP BY 1, 2, 3
