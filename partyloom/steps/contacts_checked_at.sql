-- Whether each contact's window includes the time of the export.
-- uses: contact_bounds
SELECT * EXCLUDE (valid_from, valid_to), TIMESTAMP '2024-01-15 12:00:00' AS as_of,
       coalesce(as_of BETWEEN valid_from AND valid_to, false) AS in_window
FROM contact_bounds
