-- The winning version of each enrollment record.
SELECT file_year, cds_code, ethnic, gender, enr_total, loaded_at
FROM enrollment
QUALIFY row_number() OVER (
    PARTITION BY file_year, cds_code, ethnic, gender
    ORDER BY loaded_at DESC, enr_total DESC NULLS LAST) = 1
