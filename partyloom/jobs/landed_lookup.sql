-- The prepared lookup of each manifest whose last two inputs hold each of its columns exactly once.
-- uses: landed_fields
WITH bound AS (
    SELECT manifest_name, list(line_text ORDER BY line_no) AS folders, [
        'group_noabc', 'acct_noabc', 'group_nmabc', 'curr_cdabc', 'mkt_segmntabc', 'situs_stabc', 'bocabc',
        'acct_mgrabc', 'acct_exec_nmabc', 'sales_cdabc', 'rating_stabc', 'bill_stabc', 'no_of_lvsabc', 'srcabc',
        'org_seq_idabc', 'prty_fed_idabc', 'prty_sic_cdabc', 'prty_sic_cd_descabc', 'prty_sls_cdabc',
        'prty_sls_rep_nmabc'
    ] AS wanted
    FROM manifests GROUP BY manifest_name
), held AS (
    SELECT folder, list_distinct(flatten(list(header))) AS names FROM landed_fields WHERE is_header GROUP BY folder
), sound AS (
    SELECT bound.* FROM bound JOIN held l ON l.folder = folders[6] JOIN held m ON m.folder = folders[7]
    WHERE list_contains(l.names, 'curr_cdabc') AND list_has_all(m.names, ['org_nmabc', 'org_stusabc'])
      AND list_bool_and([list_contains(l.names, name) <> list_contains(m.names, name) FOR name IN wanted])
), joined AS (
    SELECT manifest_name, [
        coalesce(l.fields[list_position(l.header, name)], m.fields[list_position(m.header, name)]) FOR name IN wanted
    ] AS cells
    FROM sound
    JOIN landed_fields l ON l.folder = folders[6] AND NOT l.is_header
    LEFT JOIN landed_fields m ON m.folder = folders[7] AND NOT m.is_header
        AND m.fields[list_position(m.header, 'org_stusabc')] = 'ACTIVE'
        AND trim(m.fields[list_position(m.header, 'org_nmabc')], ' ')
            = trim(l.fields[list_position(l.header, 'curr_cdabc')], ' ')
)
SELECT manifest_name,
       trim(cells[1], ' ') AS group_noabc, trim(cells[2], ' ') AS acct_noabc, cells[3] AS group_nmabc,
       cells[4] AS curr_cdabc, cells[5] AS mkt_segmntabc, cells[6] AS situs_stabc, cells[7] AS bocabc,
       cells[8] AS acct_mgrabc, cells[9] AS acct_exec_nmabc, cells[10] AS sales_cdabc, cells[11] AS rating_stabc,
       cells[12] AS bill_stabc, cells[13] AS no_of_lvsabc, cells[14] AS srcabc, cells[15] AS org_seq_idabc,
       cells[16] AS prty_fed_idabc, cells[17] AS prty_sic_cdabc, cells[18] AS prty_sic_cd_descabc,
       cells[19] AS prty_sls_cdabc, cells[20] AS prty_sls_rep_nmabc
FROM joined
