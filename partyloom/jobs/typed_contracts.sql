-- Each contract row with its typed values and its first problem.
SELECT * EXCLUDE (enddateabc),
       CASE WHEN contract_class IS NULL OR contract_id IS NULL THEN 'null_key'
            WHEN group_no IS NULL THEN 'no_reference'
            WHEN start_day IS NULL THEN 'bad_start'
            WHEN end_day IS NULL AND enddateabc <> 'NULL' THEN 'bad_end'
            WHEN end_day < start_day THEN 'ends_before_start' END AS problem
FROM (
    SELECT cabc AS contract_class, iabc AS contract_id,
           CASE WHEN referencenumbabc <> 'NULL' THEN group_of(referencenumbabc) END AS group_no,
           CASE WHEN referencenumbabc <> 'NULL' THEN account_of(referencenumbabc) END AS account_no,
           CAST(valid_time(startdateabc) AS DATE) AS start_day, CAST(valid_time(enddateabc) AS DATE) AS end_day,
           enddateabc
    FROM contract_stubs
)
