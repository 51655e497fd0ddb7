SELECT source_station_id, target_station_id, relationship_type, line_name, travel_seconds FROM track_links
UNION ALL
SELECT target_station_id, source_station_id, relationship_type, line_name, travel_seconds FROM track_links
