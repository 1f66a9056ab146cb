-- Each organization with its roles.
SELECT cabc AS org_class, iabc AS org_id, nameabc AS org_name, roleabc AS role_code,
       c_occtrstb_contractrolesabc AS contract_class, i_occtrstb_contractrolesabc AS contract_id
FROM organizations LEFT JOIN party_roles ON c_ocprty_contractrolesabc = cabc AND i_ocprty_contractrolesabc = iabc
