-- Each contact with its bounds as instants.
-- uses: renamed_contacts
SELECT *,
       if(coalesce(effective_from, 'NULL') = 'NULL', TIMESTAMP '1800-01-01', valid_time(effective_from)) AS valid_from,
       if(coalesce(effective_to, 'NULL') = 'NULL', TIMESTAMP '2100-01-01', valid_time(effective_to)) AS valid_to
FROM renamed_contacts
