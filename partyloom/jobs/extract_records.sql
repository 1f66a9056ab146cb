-- The classic extract: the master's non-null values joined by pipes, with empty input values read as null.
WITH organizations AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM organizations),
     party_roles AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM party_roles),
     contract_stubs AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM contract_stubs),
     domain_codes AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM domain_codes),
     contacts AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM contacts),
     group_lookup AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM group_lookup),
     master_orgs AS (SELECT nullif(COLUMNS(*), '') AS '\0' FROM master_orgs)
SELECT concat_ws('|', *COLUMNS(*)) AS record FROM definition(party_master)
