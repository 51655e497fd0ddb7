SELECT length(abs(code)::VARCHAR)::INTEGER AS code_length, count(*) AS row_count FROM procedures GROUP BY 1
