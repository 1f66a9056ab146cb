-- Each organization with the least pair and the number of all that it can reach through shared keys.
-- uses: organization_keys
WITH RECURSIVE links AS (
    SELECT DISTINCT [cabc, iabc] AS pair, unnest(['tax ' || tax_key, 'name ' || name_key]) AS link
    FROM organization_keys
), reachable AS (
    SELECT pair, pair AS other FROM links
    UNION
    SELECT r.pair, b.pair FROM reachable r JOIN links a ON a.pair = r.other JOIN links b ON b.link = a.link
)
SELECT pair[1] AS org_class, pair[2] AS org_id, min(other)[1] AS cluster_class, min(other)[2] AS cluster_id,
       count(*) AS cluster_size
FROM reachable
GROUP BY pair
