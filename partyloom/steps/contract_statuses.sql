-- Each contract with the label of its status.
-- uses: renamed_contracts
SELECT contract_class, contract_id, status_code, nameabc AS status
FROM renamed_contracts LEFT JOIN domain_codes ON iabc = status_code
