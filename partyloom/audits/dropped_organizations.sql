-- Organizations without a row in the master, and the point at which each is lost.
SELECT o.cabc AS org_class, o.iabc AS org_id, max(o.nameabc) AS account_name,
       CASE WHEN o.cabc IS NULL OR o.iabc IS NULL THEN 'null_key'
            WHEN count(r.i_ocprty_contractrolesabc) = 0 THEN 'no_role'
            WHEN count(c.iabc) = 0 THEN 'no_contract'
            WHEN count(c.referencenumbabc) = 0 THEN 'no_reference'
            ELSE 'unknown_group' END AS reason
FROM organizations o
LEFT JOIN party_roles r ON r.c_ocprty_contractrolesabc = o.cabc AND r.i_ocprty_contractrolesabc = o.iabc
LEFT JOIN contract_stubs c ON c.cabc = r.c_occtrstb_contractrolesabc AND c.iabc = r.i_occtrstb_contractrolesabc
LEFT JOIN (SELECT DISTINCT trim(group_noabc, ' ') AS group_no FROM group_lookup) g
       ON g.group_no = group_of(c.referencenumbabc)
GROUP BY o.cabc, o.iabc
HAVING count(g.group_no) = 0
