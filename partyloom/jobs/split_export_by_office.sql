-- How many rows of each input each benefit office gets, and how many of them another office gets too.
WITH entries AS (
    SELECT row_number() OVER () AS id, trim(nullif(group_noabc, ''), ' ') AS group_no,
           min(nullif(bocabc, '')) OVER (PARTITION BY group_no) AS office
    FROM group_lookup WHERE group_noabc <> ''
), offices AS (
    SELECT DISTINCT office FROM entries
), stubs AS (
    SELECT id, office, nullif(cabc, '') AS class, nullif(iabc, '') AS instance
    FROM (SELECT *, row_number() OVER () AS id FROM contract_stubs WHERE referencenumbabc <> '')
    JOIN (SELECT DISTINCT group_no, office FROM entries) ON group_no = group_of(referencenumbabc)
), roles AS (
    SELECT id, office, nullif(c_ocprty_contractrolesabc, '') AS class, nullif(i_ocprty_contractrolesabc, '') AS instance
    FROM (SELECT *, row_number() OVER () AS id FROM party_roles)
    JOIN (SELECT DISTINCT office, class, instance FROM stubs) AS taker
        ON taker.class = c_occtrstb_contractrolesabc AND taker.instance = i_occtrstb_contractrolesabc
), parties AS (
    SELECT DISTINCT office, class, instance FROM roles
), taken AS (
    SELECT 'group_lookup' AS input_name, id, office FROM entries
    UNION ALL SELECT 'contract_stubs', id, office FROM stubs
    UNION ALL SELECT 'party_roles', id, office FROM roles
    UNION ALL SELECT 'organizations', id, office
    FROM (SELECT *, row_number() OVER () AS id FROM organizations) JOIN parties ON class = cabc AND instance = iabc
    UNION ALL SELECT 'contacts', id, office
    FROM (SELECT *, row_number() OVER () AS id FROM contacts)
    JOIN parties ON class = c_ocprty_pointsofcontaabc AND instance = i_ocprty_pointsofcontaabc
    UNION ALL SELECT 'domain_codes', id, office FROM (SELECT row_number() OVER () AS id FROM domain_codes), offices
    UNION ALL SELECT 'master_orgs', id, office FROM (SELECT row_number() OVER () AS id FROM master_orgs), offices
), slots AS (
    SELECT office, unnest(['organizations', 'party_roles', 'contract_stubs', 'domain_codes', 'contacts', 'group_lookup',
                           'master_orgs']) AS input_name
    FROM offices
)
SELECT slots.office AS benefit_office, slots.input_name, count(takers) AS row_count,
       count(*) FILTER (takers > 1) AS shared_rows
FROM slots
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY input_name, id) AS takers FROM taken) AS found
    ON found.input_name = slots.input_name AND found.office IS NOT DISTINCT FROM slots.office
GROUP BY ALL
