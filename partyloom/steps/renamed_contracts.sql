-- The contracts under the library's column names.
SELECT cabc AS contract_class, iabc AS contract_id, startdateabc AS start_date, enddateabc AS end_date,
       contractstatuabc AS status_code, referencenumbabc AS reference_no
FROM contract_stubs
