-- Each organization and role with the labels of both codes.
SELECT o.cabc AS org_class, o.iabc AS org_id, partytypeabc AS type_code, t.nameabc AS party_type,
       roleabc AS role_code, r.nameabc AS party_role
FROM organizations o
LEFT JOIN party_roles ON c_ocprty_contractrolesabc = o.cabc AND i_ocprty_contractrolesabc = o.iabc
LEFT JOIN domain_codes t ON t.iabc = partytypeabc
LEFT JOIN domain_codes r ON r.iabc = roleabc
