SELECT * FROM {{merge_reading_edges}}
