-- For each column of each input of the sound manifests, the files that have it and counts of its values.
-- uses: landed_fields, manifest_check
WITH lines AS (
    SELECT *
    FROM (SELECT DISTINCT input_name, folder FROM manifest_check
          QUALIFY bool_and(status = 'ok') OVER (PARTITION BY manifest_name))
    JOIN landed_fields USING (folder)
), cells AS (
    SELECT input_name, column_name, is_header, list_position(header, column_name) AS place, fields[place] AS value
    FROM (SELECT DISTINCT input_name, unnest(header) AS column_name FROM lines WHERE is_header)
    JOIN lines USING (input_name)
    WHERE column_name IS NOT NULL
)
SELECT input_name, column_name, count(place) FILTER (is_header) AS files_with,
       count(*) FILTER (is_header AND place IS NULL) AS files_without,
       list_sort(list(DISTINCT place) FILTER (place IS NOT NULL)) AS positions,
       count(*) FILTER (NOT is_header) AS row_count, count(*) FILTER (NOT is_header AND value IS NULL) AS null_values,
       count(DISTINCT value) FILTER (NOT is_header) AS distinct_values
FROM cells
GROUP BY input_name, column_name
