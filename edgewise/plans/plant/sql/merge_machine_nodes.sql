SELECT DISTINCT machine_id, machine_type, current_status, risk_level, plant_code, installed_ts FROM machines
