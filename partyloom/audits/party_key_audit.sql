-- Organizations whose id gives no party key or an oddly spelled one.
SELECT org_class, org_id, problem, CASE WHEN problem = 'odd_spelling' THEN org_class || '~' || org_id END AS party_key,
       (SELECT count(*) FROM party_roles
        WHERE c_ocprty_contractrolesabc = org_class AND i_ocprty_contractrolesabc = org_id) AS role_rows
FROM (
    SELECT DISTINCT cabc AS org_class, iabc AS org_id,
           CASE WHEN NOT regexp_full_match(iabc, '[+-]?[0-9]+([.][0-9]*)?') THEN 'not_numeric'
                WHEN try_cast(split_part(iabc, '.', 1) AS DOUBLE) < 1 THEN 'not_positive'
                WHEN try_cast(split_part(iabc, '.', 1) AS INTEGER) IS NULL THEN 'too_large'
                WHEN NOT regexp_full_match(iabc, '[1-9][0-9]*') THEN 'odd_spelling' END AS problem
    FROM organizations
    WHERE cabc IS NOT NULL AND iabc IS NOT NULL
)
WHERE problem IS NOT NULL
