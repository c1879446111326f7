-- The gazetteer's short county names.
SELECT countyfip, replace(county_name, ' County', '') AS county FROM counties
