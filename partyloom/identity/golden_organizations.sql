-- One merged record per cluster of organizations.
-- uses: organization_keys, organization_clusters
SELECT cluster_class, cluster_id, cluster_size AS members,
       first(nameabc ORDER BY valid_time(lastupdatedateabc) DESC NULLS LAST, nameabc DESC)
           FILTER (name_key IS NOT NULL) AS org_name,
       first(corporatetaxnabc ORDER BY valid_time(lastupdatedateabc) DESC NULLS LAST, corporatetaxnabc DESC)
           FILTER (tax_key IS NOT NULL) AS tax_id,
       coalesce(any_value(contracts), 0) AS contract_count
FROM organization_clusters
JOIN organization_keys ON cabc = org_class AND iabc = org_id
LEFT JOIN (
    SELECT cluster_class, cluster_id,
           count(DISTINCT (c_occtrstb_contractrolesabc, i_occtrstb_contractrolesabc)) AS contracts
    FROM organization_clusters
    JOIN party_roles ON c_ocprty_contractrolesabc = org_class AND i_ocprty_contractrolesabc = org_id
    WHERE c_occtrstb_contractrolesabc IS NOT NULL AND i_occtrstb_contractrolesabc IS NOT NULL
    GROUP BY ALL
) USING (cluster_class, cluster_id)
GROUP BY cluster_class, cluster_id, cluster_size
