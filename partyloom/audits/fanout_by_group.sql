-- How the two lookups multiply or lose the parties of each group.
-- uses: party_keys, prepared_lookup, enriched_parties
SELECT *, matched_rows + rejected_rows * lookup_rows AS output_rows, if(lookup_rows = 0, rejected_rows, 0) AS lost_rows
FROM (
    SELECT group_no,
           (SELECT count(*) FROM party_keys k WHERE k.group_no = e.group_no) AS party_rows,
           (SELECT count(*) FROM prepared_lookup WHERE group_noabc = e.group_no) AS lookup_rows,
           count(group_name) AS matched_rows, count(*) - count(group_name) AS rejected_rows
    FROM enriched_parties e
    GROUP BY group_no
)
