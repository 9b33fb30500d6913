-- Each non-empty line of each file as a list of fields. The header is record 0.
WITH decoded AS (
    SELECT file_id,
           array_to_string([chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(content), '..')], '')
               AS text
    FROM export_files
), split AS (
    SELECT file_id, [line FOR line IN regexp_split_to_array(text, '\r?\n') IF line != ''] AS lines FROM decoded
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) || ',' AS line FROM split
)
SELECT file_id,
       record_no,
       regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)*') AS quotes_closed,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^,]*),', 1)] AS fields
FROM numbered
