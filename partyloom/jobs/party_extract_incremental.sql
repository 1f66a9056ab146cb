-- The classic extract of the organization rows changed in the quarter before the export, or at no valid time.
WITH organizations AS (
    SELECT * FROM organizations
    WHERE valid_time(lastupdatedateabc) IS NULL
       OR (valid_time(lastupdatedateabc) > TIMESTAMP '2023-10-15 12:00:00'
           AND valid_time(lastupdatedateabc) <= TIMESTAMP '2024-01-15 12:00:00')
)
SELECT * FROM definition(extract_records)
