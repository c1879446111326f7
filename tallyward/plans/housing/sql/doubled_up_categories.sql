-- Overcrowding and the seven relationships, as 1, 0 or unknown.
SELECT person_id,
       crowded::INT AS overcrowded,
       (child AND sftype IN (3, 4) AND adult)::INT AS middle_generation,
       (kin AND age < 65)::INT * (NOT exempt_sibling)::INT AS younger_relative,
       CASE WHEN relate <> 9 THEN 0
            WHEN in_care IS NOT FALSE THEN (NOT in_care)::INT
            WHEN minor_mother IS NOT FALSE THEN (NOT minor_mother)::INT
            ELSE (NOT minor_father)::INT
       END AS grandchild,
       (child AND sftype IN (1, 2))::INT AS married_child,
       (related = 1260 AND (NOT partners_child OR adult AND crowded))::INT AS non_relative,
       (child AND sftype = 0 AND adult AND crowded)::INT AS single_adult_child,
       (kin AND age >= 65 AND crowded)::INT AS older_relative
FROM (
    SELECT *,
           age >= 18 AS adult,
           numprec > 2 * (bedrooms::BIGINT - 1) AS crowded,
           relate IN (3, 4) AS child,
           relate IN (5, 6, 7, 8, 10) AS kin,
           momloc_head = 0 AND poploc_head = 0 AND sploc_head = 0 AND nchild_head = 0 AS lone_head,
           relate = 7 AND momloc = 0 AND poploc = 0
               AND (age < 18 OR lone_head AND sploc = 0 AND nchild = 0) AS exempt_sibling,
           gcrespon_head = 2 AND age < 18 AS in_care,
           sftype = 4 AND age_mom < 18 AS minor_mother,
           sftype = 3 AND age_pop < 18 AS minor_father,
           coalesce(1114 IN (related_mom, related_pop), false) AS partners_child
    FROM persons
)
