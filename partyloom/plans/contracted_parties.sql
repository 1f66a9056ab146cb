-- The parties that have a contract reference, with their contact.
-- uses: party_contracts, current_contacts
SELECT org_class, org_id, reference_no, account_name, tax_id, start_date, end_date, status,
       party_type, party_role, last_update, contact_name
FROM party_contracts LEFT JOIN current_contacts USING (org_class, org_id)
WHERE reference_no IS NOT NULL
