"""Declared schemas of the source tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file whose columns have drifted fails at read time rather than producing
silently wrong types downstream.
"""

from __future__ import annotations

TABLE_SCHEMAS: dict[str, str] = {
    # payment fraud
    "accounts": (
        "account_id BIGINT, labels ARRAY<STRING>, fraud_money_transfer INT, "
        "created_ts TIMESTAMP, country_code STRING, account_tier STRING"
    ),
    "identifier_links": (
        "account_id BIGINT, identifier_id BIGINT, relationship_type STRING, linked_ts TIMESTAMP"
    ),
    "transfers": (
        "transfer_id BIGINT, sender_id BIGINT, receiver_id BIGINT, amount DECIMAL(18,2), "
        "currency STRING, status STRING, transfer_ts TIMESTAMP, ingest_ts TIMESTAMP, memo STRING"
    ),
    # plant
    "machines": (
        "machine_id BIGINT, machine_type STRING, current_status STRING, risk_level STRING, "
        "plant_code STRING, installed_ts TIMESTAMP"
    ),
    "feeds": (
        "load_seq BIGINT, src_machine_id BIGINT, dst_machine_id BIGINT, "
        "relationship_type STRING, throughput_rate BIGINT"
    ),
    "sensors": "sensor_id BIGINT, sensor_type STRING, machine_id BIGINT, installed_ts TIMESTAMP",
    "sensor_readings": (
        "sensor_id BIGINT, machine_id BIGINT, reading_type STRING, reading_value DOUBLE, "
        "reading_ts TIMESTAMP, received_ts TIMESTAMP"
    ),
    # transit
    "stations": "station_id BIGINT, station_name STRING, area_code STRING",
    "track_links": (
        "source_station_id BIGINT, target_station_id BIGINT, relationship_type STRING, "
        "line_name STRING, travel_seconds INT"
    ),
    # patient care
    "patients": (
        "patient_id STRING, birth_date DATE, death_date DATE, gender STRING, county STRING"
    ),
    "procedures": (
        "start_ts TIMESTAMP, stop_ts TIMESTAMP, patient_id STRING, encounter_id STRING, "
        "code BIGINT, description STRING, base_cost DOUBLE, reason_code BIGINT, "
        "reason_description STRING"
    ),
    "procedure_catalog": "code BIGINT, description STRING, category STRING",
}
