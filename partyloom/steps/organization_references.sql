-- Each organization with its roles and the references of their contracts.
-- uses: organization_roles, renamed_contracts
SELECT org_class, org_id, org_name, contract_class, contract_id, role_code, reference_no
FROM organization_roles LEFT JOIN renamed_contracts USING (contract_class, contract_id)
