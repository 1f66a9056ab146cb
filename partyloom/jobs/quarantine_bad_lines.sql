-- Data lines that repeat their header or have another number of fields.
-- uses: landed_fields
SELECT folder, file_name, line_no, line_text, len(fields)::INTEGER AS field_count, len(header)::INTEGER AS header_count,
       CASE WHEN line_text = header_text THEN 'repeated_header'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason
FROM landed_fields
WHERE NOT is_header AND (line_text = header_text OR len(fields) <> len(header))
