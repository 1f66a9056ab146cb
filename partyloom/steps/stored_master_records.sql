-- Storing the records changes none of them.
-- uses: master_records
SELECT record FROM master_records
