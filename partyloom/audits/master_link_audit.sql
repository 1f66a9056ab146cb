-- The state in the master list of each business unit that the lookup names.
SELECT *,
       CASE WHEN master_rows = 0 THEN 'unknown' WHEN active_rows = 0 THEN 'inactive'
            WHEN active_rows = 1 THEN 'ok' ELSE 'ambiguous' END AS link_state,
       if(active_rows > 1, lookup_rows * (active_rows - 1), 0) AS added_rows
FROM (
    SELECT unit_name, lookup_rows,
           (SELECT count(*) FROM master_orgs WHERE trim(org_nmabc, ' ') = unit_name) AS master_rows,
           (SELECT count(*) FROM master_orgs WHERE trim(org_nmabc, ' ') = unit_name AND org_stusabc = 'ACTIVE')
               AS active_rows
    FROM (SELECT trim(curr_cdabc, ' ') AS unit_name, count(*) AS lookup_rows FROM group_lookup GROUP BY ALL)
)
