-- The copied attributes of relatives against those relatives' own rows.
WITH links AS (
    SELECT p.survey_year, relative, r.person_id IS NOT NULL AS present,
           CASE relative
               WHEN 'mom' THEN [p.age_mom = r.age, p.related_mom = r.related]
               WHEN 'pop' THEN [p.age_pop = r.age, p.related_pop = r.related]
               ELSE [p.poverty_head = r.poverty, p.momloc_head = r.momloc, p.poploc_head = r.poploc,
                     p.sploc_head = r.sploc, p.nchild_head = r.nchild]
           END AS agree
    FROM (
        SELECT *, unnest(['head', 'mom', 'pop']) AS relative, unnest([1, momloc, poploc]) AS place
        FROM persons
    ) AS p
    LEFT JOIN persons AS r ON r.serial = p.serial AND r.pernum = place
    WHERE p.ownershp <> 0 AND place > 0
)
SELECT survey_year, relative, count(*) AS links, count(*) FILTER (NOT present) AS absent,
       count(*) FILTER (present AND list_count(agree) < len(agree)) AS incomplete,
       count(*) FILTER (list_contains(agree, false)) AS mismatched
FROM links
GROUP BY ALL
