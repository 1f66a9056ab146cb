-- The account of each contract's reference.
-- uses: renamed_contracts
SELECT contract_class, contract_id, reference_no, account_of(reference_no) AS account_no FROM renamed_contracts
