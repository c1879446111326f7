-- Enrollment rows with a year tag and a labelled ethnic group.
SELECT file_year::VARCHAR AS year_tag, cds_code, county, school,
       ['Unknown', 'AIAN', 'Asian', 'PI', 'Filipino', 'Latino', 'Black', 'White', 'Bi/Multiracial'
       ][ethnic_order] AS ethnic_label,
       ethnic_order, gender, COLUMNS('^(kdgn|gr_|ungr_)'), enr_total
FROM (SELECT *, list_position([0, 1, 2, 3, 4, 5, 6, 7, 9], ethnic) AS ethnic_order FROM enrollment)
