-- The master with contacts by real dates and each reject filled from the first named entry of its group.
-- uses: enriched_parties_by_organization, effective_contacts, prepared_lookup
WITH parties AS (
    SELECT p.* EXCLUDE (org_class, org_id) REPLACE (e.contact_name AS contact_name)
    FROM enriched_parties_by_organization p LEFT JOIN effective_contacts e USING (org_class, org_id)
), donors AS (
    SELECT * FROM prepared_lookup
    WHERE group_nmabc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_noabc
        ORDER BY acct_noabc NULLS LAST, group_nmabc, mkt_segmntabc NULLS LAST, bocabc NULLS LAST,
                 bill_stabc NULLS LAST, rating_stabc NULLS LAST) = 1
)
SELECT * FROM parties WHERE group_name IS NOT NULL
UNION ALL
SELECT p.* REPLACE (group_nmabc AS group_name, mkt_segmntabc AS market_segment, bocabc AS benefit_office,
                    bill_stabc AS bill_state, rating_stabc AS rating_state)
FROM parties p JOIN donors ON group_no = group_noabc
WHERE p.group_name IS NULL
