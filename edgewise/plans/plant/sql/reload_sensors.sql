SELECT sensor_id, sensor_type, machine_id, installed_ts FROM sensors
