-- The good lines of the enrollment downloads that have the required columns.
-- uses: file_lines
SELECT file_id, line_no::INT AS line_no, file_year, texts[1] AS cds_code, texts[2] AS county,
       texts[3] AS school, numbers[4]::INT AS ethnic, texts[5] AS gender, numbers[6] AS kdgn,
       numbers[7] AS gr_12, numbers[8] AS enr_total, numbers[9] AS adult
FROM (
    SELECT *, [nullif(regexp_extract(replace(text, ',', ''), '^[0-9]{1,9}$'), '')::BIGINT
               FOR text IN texts] AS numbers
    FROM (
        SELECT *, [nullif(nullif(trim(fields[list_position(header, name)], ' '), ''), 'NA')
                   FOR name IN ['CDS_CODE', 'COUNTY', 'SCHOOL', 'ETHNIC', 'GENDER', 'KDGN', 'GR_12',
                                'ENR_TOTAL', 'ADULT']] AS texts
        FROM file_lines
        WHERE dataset = 'enrollment' AND good
          AND list_has_all(header, ['CDS_CODE', 'ETHNIC', 'ENR_TOTAL'])
    )
)
