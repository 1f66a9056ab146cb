-- The ten brokers with the most lives in force in each rating state.
-- uses: party_contracts
WITH served AS (
    SELECT DISTINCT org_class, org_id, group_of(reference_no) AS group_no, account_of(reference_no) AS account_no
    FROM party_contracts
    WHERE party_role = 'Broker' AND status = 'In Force'
), accounts AS (
    SELECT trim(group_noabc, ' ') AS group_no, trim(acct_noabc, ' ') AS account_no, rating_stabc AS rating_state,
           max(if(regexp_full_match(no_of_lvsabc, '[0-9]{1,9}'), try_cast(no_of_lvsabc AS BIGINT), 0)) AS covered
    FROM group_lookup
    WHERE rating_stabc IS NOT NULL
    GROUP BY ALL
)
SELECT rating_state,
       (row_number() OVER (PARTITION BY rating_state ORDER BY sum(covered) DESC, org_class, org_id))::INTEGER AS place,
       org_class, org_id, count(*) AS account_count, sum(covered)::BIGINT AS lives
FROM served JOIN accounts USING (group_no, account_no)
GROUP BY rating_state, org_class, org_id
QUALIFY place <= 10
