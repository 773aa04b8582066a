-- uses: landed_lines, csv_layouts
-- Every record with its fields as the strict load reads them (texts) and as the tolerant one does (fields).
WITH split AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted,
        [
            nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS texts,
        [
            CASE kind
                WHEN 'bigint' THEN '-?[0-9]{1,18}'
                WHEN 'int' THEN '-?[0-9]{1,9}'
                WHEN 'double' THEN '-?[0-9]{1,9}(\.[0-9]+)?'
                ELSE '(?s).*'
            END
            FOR kind IN kinds
        ] AS patterns
    FROM landed_lines JOIN csv_layouts USING (dataset)
    WHERE line_no <> 1 AND line <> ''
),
examined AS (
    SELECT
        *,
        [nullif(field, 'NULL') FOR field IN texts] AS fields,
        list_filter(texts, lambda field, i: NOT regexp_full_match(field, patterns[i])) AS misfits
    FROM split
)
SELECT
    file_path, line_no, folder, dataset, landed_at, line, texts, fields,
    well_quoted AND len(texts) = len(kinds) AND len(misfits) = 0 AS well_formed,
    CASE
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN len(list_filter(misfits, lambda field: field <> 'NULL')) > 0 THEN 'bad_number'
        WHEN len(list_filter(fields, lambda field, i: field IS NULL AND kinds[i] <> 'double')) > 0
            THEN 'null_value'
        WHEN len(list_filter(fields, lambda field, i: kinds[i] = 'text' AND length(field) > max_length)) > 0
            THEN 'too_long'
    END AS reason
FROM examined
