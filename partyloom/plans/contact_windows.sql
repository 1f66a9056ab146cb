-- Each contact's real bounds and its state at the time of the export.
SELECT *, CASE WHEN org_class <= '0' THEN 'unowned'
               WHEN valid_from IS NULL OR valid_to IS NULL THEN 'bad_date'
               WHEN valid_from > valid_to THEN 'inverted'
               WHEN valid_from > TIMESTAMP '2024-01-15 12:00:00' THEN 'future'
               WHEN valid_to < TIMESTAMP '2024-01-15 12:00:00' THEN 'expired'
               ELSE 'effective' END AS window_state
FROM (
    SELECT coalesce(c_ocprty_pointsofcontaabc, '0') AS org_class, i_ocprty_pointsofcontaabc AS org_id,
           contactnameabc AS contact_name,
           if(coalesce(effectivefromabc, 'NULL') = 'NULL', TIMESTAMP '1800-01-01', valid_time(effectivefromabc))
               AS valid_from,
           if(coalesce(effectivetoabc, 'NULL') = 'NULL', TIMESTAMP '2100-01-01', valid_time(effectivetoabc))
               AS valid_to
    FROM contacts
)
