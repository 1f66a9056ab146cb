-- Each lookup row with its active business units.
-- uses: prepared_lookup
SELECT group_noabc AS group_no, acct_noabc AS account_no, curr_cdabc AS unit_name, org_seq_idabc AS unit_sequence
FROM prepared_lookup
