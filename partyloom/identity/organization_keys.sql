-- The organizations that have a whole pair, with their tax key and name key; placeholders are null.
SELECT *, CASE WHEN regexp_matches(corporatetaxnabc, '[1-9]')
               THEN regexp_replace(corporatetaxnabc, '[^0-9]', '', 'g') END AS tax_key,
       nullif(nullif(trim(regexp_replace(ascii_upper(nameabc), '[ \t]+', ' ', 'g'), ' '), ''), 'NULL') AS name_key
FROM organizations
WHERE cabc IS NOT NULL AND iabc IS NOT NULL
