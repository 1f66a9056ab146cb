-- The master's rows by their pattern of nulls and the pipes inside their values.
-- uses: party_master
SELECT null_pattern, inner_pipes, count(*) AS records,
       (length(replace(null_pattern, '0', '')) + inner_pipes)::INTEGER AS field_count,
       CASE WHEN null_pattern LIKE '%0%1%' THEN strpos(null_pattern, '0')::INTEGER END AS first_gap
FROM (
    SELECT array_to_string([if(field IS NULL, '0', '1') FOR field IN fields], '') AS null_pattern,
           (len(string_split(array_to_string(fields, ''), '|')) - 1)::INTEGER AS inner_pipes
    FROM (SELECT list_value(*COLUMNS(*)) AS fields FROM party_master)
)
GROUP BY null_pattern, inner_pipes
