-- Homeless students by race in the counties and the state.
-- uses: homeless_counts_panel
SELECT agg_level, cds, if(agg_level = 'state', 'Marovia', area_name) AS county,
       * EXCLUDE (agg_level, cds, school_year, page_id, area_name)
FROM homeless_counts_panel
WHERE school_year = '2022-23' AND agg_level IN ('county', 'state')
