SELECT sensor_id, machine_id, reading_type, reading_value, reading_ts, min(received_ts) AS first_received_ts
FROM sensor_readings
GROUP BY sensor_id, machine_id, reading_type, reading_value, reading_ts
