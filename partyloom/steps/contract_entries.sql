-- Each contract that has a reference, with its lookup rows.
-- uses: referenced_contracts, prepared_lookup
SELECT contract_class, contract_id, group_no, account_no, group_nmabc AS group_name, mkt_segmntabc AS market_segment,
       bocabc AS benefit_office, bill_stabc AS bill_state, rating_stabc AS rating_state
FROM referenced_contracts LEFT JOIN prepared_lookup ON group_noabc = group_no AND acct_noabc = account_no
