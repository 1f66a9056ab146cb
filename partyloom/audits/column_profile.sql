-- Faults and distinct values in every column of the seven inputs.
WITH cells AS (
    SELECT 'organizations' AS table_name, * FROM organizations UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'party_roles', * FROM party_roles UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'contract_stubs', * FROM contract_stubs UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'domain_codes', * FROM domain_codes UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'contacts', * FROM contacts UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'group_lookup', * FROM group_lookup UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
    UNION ALL SELECT 'master_orgs', * FROM master_orgs UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(*)))
)
SELECT c.table_name, lower(c.column_name) AS column_name, count(header) AS row_count,
       count(header) - count(cell) AS null_values,
       count(*) FILTER (cell = 'NULL') AS null_texts,
       count(*) FILTER (regexp_matches(cell, '^[ \t]|[ \t]$')) AS padded_values,
       count(*) FILTER (contains(cell, '|')) AS piped_values,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM information_schema.columns c LEFT JOIN cells ON cells.table_name = c.table_name AND header = c.column_name
WHERE c.table_name IN ('organizations', 'party_roles', 'contract_stubs', 'domain_codes', 'contacts',
                       'group_lookup', 'master_orgs')
GROUP BY ALL
