-- Contracts that do not have exactly one policyholder.
-- uses: party_contracts
SELECT c.cabc AS contract_class, c.iabc AS contract_id,
       count(DISTINCT (org_class, org_id)) FILTER (party_role = 'Policyholder') AS holders,
       count(DISTINCT (org_class, org_id)) FILTER (org_id IS NOT NULL) AS parties
FROM (SELECT DISTINCT cabc, iabc FROM contract_stubs WHERE cabc IS NOT NULL AND iabc IS NOT NULL) c
LEFT JOIN party_contracts p ON p.contract_class = c.cabc AND p.contract_id = c.iabc
GROUP BY c.cabc, c.iabc
HAVING holders <> 1
