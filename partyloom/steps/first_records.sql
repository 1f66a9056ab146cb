-- The five least records.
-- uses: master_records
SELECT record FROM master_records ORDER BY record LIMIT 5
