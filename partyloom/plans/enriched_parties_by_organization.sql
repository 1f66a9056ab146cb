-- The parties after the exact lookup, with the pair of their organization.
-- uses: party_keys, prepared_lookup
SELECT org_class, org_id, party_key, group_no, group_nmabc AS group_name, account_no, account_name,
       party_type, party_role, status, tax_id, start_date, end_date, contact_name,
       mkt_segmntabc AS market_segment, bocabc AS benefit_office, bill_stabc AS bill_state,
       rating_stabc AS rating_state, cont_name, erisa_indicator
FROM party_keys LEFT JOIN prepared_lookup ON group_no = group_noabc AND account_no = acct_noabc
