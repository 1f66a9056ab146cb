-- Every organization with its roles, contracts and the labels of its three codes.
SELECT o.cabc AS org_class, o.iabc AS org_id, o.nameabc AS account_name, o.corporatetaxnabc AS tax_id,
       o.lastupdatedateabc AS last_update, c.cabc AS contract_class, c.iabc AS contract_id,
       c.referencenumbabc AS reference_no, c.startdateabc AS start_date, c.enddateabc AS end_date,
       type_code.nameabc AS party_type, role_code.nameabc AS party_role, status_code.nameabc AS status
FROM organizations o
LEFT JOIN party_roles r ON r.c_ocprty_contractrolesabc = o.cabc AND r.i_ocprty_contractrolesabc = o.iabc
LEFT JOIN contract_stubs c ON c.cabc = r.c_occtrstb_contractrolesabc AND c.iabc = r.i_occtrstb_contractrolesabc
LEFT JOIN domain_codes type_code ON type_code.iabc = o.partytypeabc
LEFT JOIN domain_codes role_code ON role_code.iabc = r.roleabc
LEFT JOIN domain_codes status_code ON status_code.iabc = c.contractstatuabc
