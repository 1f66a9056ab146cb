-- Each organization row with its classic contact.
-- uses: current_contacts
SELECT cabc AS org_class, iabc AS org_id, nameabc AS org_name, contact_name
FROM organizations LEFT JOIN current_contacts c ON c.org_class = cabc AND c.org_id = iabc
