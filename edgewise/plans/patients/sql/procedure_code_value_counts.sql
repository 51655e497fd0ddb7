SELECT code, count(*) AS row_count FROM procedures GROUP BY code ORDER BY row_count DESC, code
