-- The group of each contract's reference.
-- uses: renamed_contracts
SELECT contract_class, contract_id, reference_no, group_of(reference_no) AS group_no FROM renamed_contracts
