-- The non-blank landed lines, split into values, each with the header of its file.
SELECT *, row_number() OVER file = 1 AS is_header, first_value(line_text) OVER file AS header_text,
       list_transform(first_value(fields) OVER file, lambda name: ascii_lower(name)) AS header
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
    ) AS fields
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
)
WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_no)
