-- The corrected master with the organization versions and the contacts of 30 days after the export.
-- uses: organization_history, contact_windows
WITH organizations (cabc, iabc, nameabc, corporatetaxnabc, partytypeabc, lastupdatedateabc) AS (
    SELECT org_class, org_id, org_name, tax_id, type_code, NULL::VARCHAR
    FROM organization_history
    WHERE coalesce(valid_from <= TIMESTAMP '2024-02-14 12:00:00', true)
      AND coalesce(valid_to > TIMESTAMP '2024-02-14 12:00:00', true)
), contacts (c_ocprty_pointsofcontaabc, i_ocprty_pointsofcontaabc, contactnameabc, effectivefromabc, effectivetoabc)
AS (
    SELECT org_class, org_id, contact_name, 'NULL', 'NULL'
    FROM contact_windows
    WHERE TIMESTAMP '2024-02-14 12:00:00' BETWEEN valid_from AND valid_to
)
SELECT * FROM definition(party_master_corrected)
