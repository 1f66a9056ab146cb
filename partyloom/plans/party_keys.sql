-- The parties with their key and the two halves of their reference.
-- uses: contracted_parties
SELECT org_class, org_id,
       CASE WHEN regexp_full_match(org_id, '[+-]?[0-9]+([.][0-9]*)?')
                 AND try_cast(split_part(org_id, '.', 1) AS INTEGER) > 0
            THEN org_class || '~' || org_id END AS party_key,
       group_of(reference_no) AS group_no, account_of(reference_no) AS account_no,
       account_name, tax_id, start_date, end_date, status, party_type, party_role, last_update, contact_name,
       NULL::VARCHAR AS cont_name, NULL::VARCHAR AS erisa_indicator
FROM contracted_parties
