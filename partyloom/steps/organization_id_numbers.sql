-- Each organization's id as a 32-bit integer.
SELECT cabc AS org_class, iabc AS org_id,
       CASE WHEN regexp_full_match(iabc, '[+-]?[0-9]+([.][0-9]*)?')
            THEN try_cast(split_part(iabc, '.', 1) AS INTEGER) END AS id_number
FROM organizations
