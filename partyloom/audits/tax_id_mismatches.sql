-- Policyholders whose tax number is not the one that the lookup holds for their account.
-- uses: party_contracts
SELECT * FROM (
    SELECT DISTINCT org_class, org_id, group_of(reference_no) AS group_no, account_of(reference_no) AS account_no,
           regexp_replace(tax_id, '[^0-9]', '', 'g') AS org_tax,
           regexp_replace(prty_fed_idabc, '[^0-9]', '', 'g') AS lookup_tax
    FROM party_contracts JOIN group_lookup
      ON trim(group_noabc, ' ') = group_of(reference_no) AND trim(acct_noabc, ' ') = account_of(reference_no)
    WHERE party_role = 'Policyholder'
)
WHERE trim(org_tax, '0') <> '' AND trim(lookup_tax, '0') <> '' AND org_tax <> lookup_tax
