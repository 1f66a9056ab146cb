-- The number of rows at each stage of the party master.
-- uses: current_contacts, party_contracts, party_keys, prepared_lookup, enriched_parties
-- uses: lookup_fallback, party_master
SELECT 'current_contacts' AS stage, count(*) AS row_count FROM current_contacts
UNION ALL SELECT 'party_contracts', count(*) FROM party_contracts
UNION ALL SELECT 'party_keys', count(*) FROM party_keys
UNION ALL SELECT 'prepared_lookup', count(*) FROM prepared_lookup
UNION ALL SELECT 'enriched_parties', count(*) FROM enriched_parties
UNION ALL SELECT 'matched', count(group_name) FROM enriched_parties
UNION ALL SELECT 'rejected', count(*) FROM enriched_parties WHERE group_name IS NULL
UNION ALL SELECT 'recovered', count(*) FROM lookup_fallback
UNION ALL SELECT 'lost', count(*) FROM enriched_parties
          WHERE group_name IS NULL AND NOT EXISTS (FROM prepared_lookup WHERE group_noabc = group_no)
UNION ALL SELECT 'party_master', count(*) FROM party_master
UNION ALL SELECT 'distinct_output', count(*) FROM (SELECT DISTINCT * FROM party_master)
