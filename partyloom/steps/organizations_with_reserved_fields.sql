-- The organizations with the two fields that are always null.
SELECT cabc AS org_class, iabc AS org_id, nameabc AS org_name,
       NULL::VARCHAR AS cont_name, NULL::VARCHAR AS erisa_indicator
FROM organizations
