SELECT * FROM (
    SELECT r.*,
           CASE WHEN r.reading_value IS NULL THEN 'null_value'
                WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
                WHEN r.machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine'
                WHEN s.machine_id IS NULL OR s.machine_id <> r.machine_id THEN 'wrong_machine'
                WHEN r.reading_type <> s.sensor_type THEN 'wrong_type' END AS reason
    FROM sensor_readings r LEFT JOIN sensors s ON s.sensor_id = r.sensor_id)
WHERE reason IS NOT NULL
