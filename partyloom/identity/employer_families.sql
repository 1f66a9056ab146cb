-- Each policyholder or affiliate with all that it can reach through shared contracts.
-- uses: party_contracts
WITH RECURSIVE links AS (
    SELECT DISTINCT [org_class, org_id] AS pair, [contract_class, contract_id] AS link
    FROM party_contracts
    WHERE contract_id IS NOT NULL AND party_role IN ('Policyholder', 'Affiliate')
), neighbours AS (
    SELECT DISTINCT a.pair, b.pair AS other FROM links a JOIN links b USING (link)
), reachable AS (
    SELECT pair, other FROM neighbours
    UNION
    SELECT r.pair, n.other FROM reachable r JOIN neighbours n ON n.pair = r.other
), families AS (
    SELECT pair, min(other) AS family, count(*) AS family_size FROM reachable GROUP BY pair
)
SELECT pair[1] AS org_class, pair[2] AS org_id, family[1] AS family_class, family[2] AS family_id,
       family_size, family_contracts
FROM families
JOIN (SELECT family, count(DISTINCT link) AS family_contracts FROM families JOIN links USING (pair) GROUP BY family)
USING (family)
