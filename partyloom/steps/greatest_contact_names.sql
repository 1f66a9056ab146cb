-- The greatest name among all contacts of each organization.
-- uses: owned_contacts
SELECT org_class, org_id, max(contact_name) AS contact_name FROM owned_contacts GROUP BY ALL
