-- The dwelling percentages of the county and state reports, as text.
-- uses: current_report_rows
SELECT agg_level, cds, row_no, if(agg_level = 'state', 'Marovia', area_name) AS county,
       label AS race_label, cells[4] AS dwelling_1, cells[5] AS dwelling_2, cells[6] AS dwelling_3,
       cells[7] AS dwelling_4, cells[8] AS dwelling_5
FROM current_report_rows
WHERE school_year = '2022-23' AND agg_level IN ('county', 'state')
