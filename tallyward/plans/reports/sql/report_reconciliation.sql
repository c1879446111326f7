-- Each report against the reports one level below it.
-- uses: homeless_counts_by_race
SELECT parent.agg_level, parent.cds, school_year, race, parent.students AS published,
       count(*) AS child_count, count(*) - count(child.students) AS hidden_count,
       coalesce(sum(child.students), 0)::BIGINT AS child_sum, child_sum - published AS gap
FROM (SELECT * FROM homeless_counts_by_race WHERE agg_level <> 'school') AS parent
JOIN homeless_counts_by_race AS child USING (school_year, race)
WHERE parent.agg_level = 'state' AND child.agg_level = 'county'
   OR parent.agg_level = 'county' AND child.agg_level = 'district' AND child.cds[:2] = parent.cds
   OR parent.agg_level = 'district' AND child.agg_level = 'school' AND child.cds[:7] = parent.cds
GROUP BY parent.agg_level, parent.cds, school_year, race, parent.students
