-- The good lines of the absence downloads that have all nine columns, under either year's names.
-- uses: file_lines
WITH renamed AS (
    SELECT *, [regexp_replace(replace(name, ' ', ''),
                              '^(ChronicAbsenteeismEligibleCumula)tiveEnrollment$', '\1')
               FOR name IN header] AS names,
           ['AcademicYear', 'AggregateLevel', 'CountyCode', 'DistrictCode', 'SchoolCode',
            'CountyName',
            'ReportingCategory', 'ChronicAbsenteeismEligibleCumula',
            'ChronicAbsenteeismCount'] AS wanted
    FROM file_lines
    WHERE dataset = 'absenteeism' AND good
), picked AS (
    SELECT *, [nullif(nullif(trim(fields[list_position(names, name)], ' '), ''), 'NA')
               FOR name IN wanted] AS texts
    FROM renamed
    WHERE list_has_all(names, wanted)
)
SELECT file_id, line_no::INT AS line_no, texts[1] AS academic_year, texts[2] AS aggregate_level,
       numbers[3]::INT AS county_code, numbers[4]::INT AS district_code,
       numbers[5]::INT AS school_code,
       texts[6] AS county_name, texts[7] AS reporting_category,
       numbers[8] AS eligible_count, numbers[9] AS absent_count
FROM (
    SELECT *, [nullif(regexp_extract(replace(text, ',', ''), '^[0-9]{1,9}$'), '')::BIGINT
               FOR text IN texts] AS numbers
    FROM picked
)
