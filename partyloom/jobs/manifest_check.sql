-- The folder, files and missing columns at each of the seven positions of each manifest.
-- uses: landed_fields
WITH inputs AS (
    SELECT place::INTEGER AS position, input_name, list(lower(column_name)) AS required
    FROM unnest(['organizations', 'party_roles', 'contract_stubs', 'domain_codes', 'contacts', 'group_lookup',
                 'master_orgs']) WITH ORDINALITY AS named(input_name, place)
    JOIN information_schema.columns ON table_name = input_name
    WHERE NOT (input_name = 'organizations' AND column_name = 'startdateabc')
    GROUP BY ALL
), slots AS (
    SELECT manifest_name, inputs.*, folders[position] AS folder
    FROM (SELECT manifest_name, list(line_text ORDER BY line_no) AS folders, unnest(range(1, 8)) AS position
          FROM manifests GROUP BY manifest_name)
    JOIN inputs USING (position)
), found AS (
    SELECT manifest_name, position, input_name, folder,
           count(*) FILTER (is_header) AS files, count(*) FILTER (NOT is_header) AS data_lines,
           coalesce(array_to_string(list_sort(list_distinct(flatten(
               list([name FOR name IN required IF list_position(header, name) IS NULL]) FILTER (is_header)
           ))), ','), '') AS missing_columns
    FROM slots LEFT JOIN landed_fields USING (folder)
    GROUP BY manifest_name, position, input_name, folder
)
SELECT *, CASE WHEN folder IS NULL THEN 'no_line' WHEN files = 0 THEN 'no_files'
               WHEN missing_columns <> '' THEN 'missing_columns' ELSE 'ok' END AS status
FROM found
