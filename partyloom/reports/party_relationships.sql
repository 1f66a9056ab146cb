-- Each policyholder with the other parties of its contracts.
-- uses: party_contracts
SELECT h.org_class AS holder_class, h.org_id AS holder_id, o.org_class AS other_class, o.org_id AS other_id,
       o.party_role AS other_role, count(DISTINCT (contract_class, contract_id)) AS contract_count,
       count(DISTINCT (contract_class, contract_id)) FILTER (h.status = 'In Force') AS in_force_count
FROM party_contracts h JOIN party_contracts o USING (contract_class, contract_id)
WHERE h.party_role = 'Policyholder' AND o.party_role IS NOT NULL
  AND (h.org_class <> o.org_class OR h.org_id <> o.org_id)
GROUP BY ALL
