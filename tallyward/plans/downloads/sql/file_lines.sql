-- The lines of every download as lists of fields, the header being line 0.
WITH files AS (
    SELECT file_id, dataset, file_year,
           [line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS lines,
           [chr(9), ',', '|', ';'] AS marks
    FROM raw_files
), lines AS (
    SELECT file_id, dataset, file_year,
           ['tab', 'comma', 'pipe', 'semicolon'][list_position(uses, list_max(uses))] AS separator,
           marks[list_position(uses, list_max(uses))] AS mark,
           generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (SELECT *, [len(string_split(lines[1], mark)) FOR mark IN marks] AS uses FROM files)
), split AS (
    SELECT * EXCLUDE (mark, line, raw), regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
           [if(field LIKE '"%',
               replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^"([^"]|"")*"?', ''),
               field)
            FOR field IN raw] AS fields
    FROM (
        SELECT *, regexp_extract_all(
                      mark || line, replace('[~]("(?:[^"]|"")*"?[^~]*|[^~]*)', '~', mark), 1) AS raw
        FROM lines
    )
)
SELECT split.*, first.fields AS header,
       split.line_no > 0 AND NOT split.unclosed AND len(split.fields) = len(first.fields) AS good
FROM split JOIN split AS first ON first.file_id = split.file_id AND first.line_no = 0
