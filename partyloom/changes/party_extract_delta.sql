-- Records with different numbers of copies in the extracts before and after the update feed.
-- uses: latest_organizations, organizations_upsert
WITH old_extract AS (
    WITH organizations (cabc, iabc, nameabc, corporatetaxnabc, partytypeabc, lastupdatedateabc) AS (
        SELECT org_class, org_id, org_name, tax_id, type_code, NULL::VARCHAR FROM latest_organizations
    )
    SELECT record, count(*) AS copies FROM definition(extract_records) GROUP BY record
), new_extract AS (
    WITH organizations (cabc, iabc, nameabc, corporatetaxnabc, partytypeabc, lastupdatedateabc) AS (
        SELECT org_class, org_id, org_name, tax_id, type_code, NULL::VARCHAR FROM organizations_upsert
    )
    SELECT record, count(*) AS copies FROM definition(extract_records) GROUP BY record
)
SELECT record, coalesce(o.copies, 0) AS old_copies, coalesce(n.copies, 0) AS new_copies
FROM old_extract o FULL JOIN new_extract n USING (record)
WHERE o.copies IS DISTINCT FROM n.copies
