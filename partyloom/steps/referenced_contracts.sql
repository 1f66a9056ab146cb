-- The contracts that have a reference, with its two halves.
-- uses: renamed_contracts
SELECT *, group_of(reference_no) AS group_no, account_of(reference_no) AS account_no
FROM renamed_contracts
WHERE reference_no IS NOT NULL
