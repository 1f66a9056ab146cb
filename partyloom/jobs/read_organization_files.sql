-- The data lines of the folders that manifests name first, read by their headers.
-- uses: landed_fields
SELECT folder, file_name, line_no,
       fields[list_position(header, 'cabc')] AS cabc,
       fields[list_position(header, 'iabc')] AS iabc,
       fields[list_position(header, 'nameabc')] AS nameabc,
       fields[list_position(header, 'corporatetaxnabc')] AS corporatetaxnabc,
       fields[list_position(header, 'lastupdatedateabc')] AS lastupdatedateabc,
       fields[list_position(header, 'partytypeabc')] AS partytypeabc
FROM landed_fields
WHERE NOT is_header AND folder IN (SELECT arg_min(line_text, line_no) FROM manifests GROUP BY manifest_name)
