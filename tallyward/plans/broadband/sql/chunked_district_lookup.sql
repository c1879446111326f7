-- The districts around each feature's centre, by counting the edges straight above it.
-- uses: shape_edges, shape_boxes
WITH centers AS (
    SELECT id AS feature_id, (min_x + max_x) / 2 AS x, (min_y + max_y) / 2 AS y
    FROM shape_boxes
    WHERE kind = 'feature'
), hits AS (
    SELECT feature_id, id AS object_id
    FROM centers JOIN shape_edges ON west <= x AND x <= east
    WHERE kind = 'district'
    GROUP BY ALL
    HAVING count(*) FILTER (x < east AND y1 + (x - x1) * slope > y) % 2 = 1
        OR bool_or(y BETWEEN south AND north AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
)
SELECT feature_id, x AS center_x, y AS center_y,
       count(DISTINCT districts.cd_code)::INT AS district_count, min(districts.cd_code) AS cd_code
FROM centers LEFT JOIN hits USING (feature_id) LEFT JOIN districts USING (object_id)
GROUP BY feature_id, x, y
