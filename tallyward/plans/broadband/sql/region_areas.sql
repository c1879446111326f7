-- The area that lies in a shape of every side of a question, for four kinds of question. The plane
-- is cut into vertical slabs in which no edges cross, and each slab is measured along its middle.
-- uses: shape_edges, shape_overlaps
WITH members AS (
    SELECT 'region' AS question, cd_code AS subject, NULL AS partner, 1 AS side,
           'district' AS kind, object_id AS id
    FROM districts
    UNION
    SELECT 'footprint', layer_name, provider, 1, 'feature', min(feature_id)
    FROM broadband_coverage
    GROUP BY layer_name, provider, srid, geom
    UNION
    SELECT 'covered', cd_code, min_speed::VARCHAR,
           unnest([1, 2]), unnest(['district', kind]), unnest([object_id, id])
    FROM shape_overlaps
    JOIN districts USING (object_id)
    JOIN (
        SELECT min(feature_id) AS id, max(nullif(max_ad_dn, 'NaN')) AS best_speed,
               unnest([NULL, 25, 100, 1000]) AS min_speed
        FROM broadband_coverage
        WHERE layer_name = 'Fixed_Consumer_Deployment'
        GROUP BY srid, geom
    ) USING (id)
    WHERE kind = 'feature' AND (min_speed IS NULL OR best_speed >= min_speed)
    UNION
    SELECT 'shared', a.cd_code, b.cd_code, unnest([1, 2]), 'district',
           unnest([a.object_id, b.object_id])
    FROM shape_overlaps AS pair
    JOIN districts AS a ON a.object_id = pair.object_id
    JOIN districts AS b ON b.object_id = pair.id
    WHERE kind = 'district' AND a.cd_code < b.cd_code
), questions AS (
    SELECT question, subject, partner, max(side) AS sides,
           row_number() OVER (ORDER BY question, subject, partner) AS q,
           list({'side': side, 'kind': kind, 'id': id}) AS shapes
    FROM members
    GROUP BY question, subject, partner
), edges AS MATERIALIZED (
    SELECT q, sides, side, x1, y1, slope, west, east, south, north, sense * sign(x2 - x1) AS step,
           unnest(range(floor(west / 200)::BIGINT, floor(east / 200)::BIGINT + 1)) AS stripe
    FROM (SELECT q, sides, unnest(shapes, recursive := true) FROM questions)
    JOIN shape_edges USING (kind, id)
    WHERE west < east
), cuts AS (
    SELECT q, unnest([west, east]) AS x FROM edges
    UNION
    SELECT q, a.x1 + (b.y1 - a.y1 + (a.x1 - b.x1) * b.slope) / (a.slope - b.slope) AS x
    FROM edges AS a JOIN edges AS b USING (q, stripe)
    WHERE a.slope < b.slope AND a.south <= b.north AND b.south <= a.north
      AND x > greatest(a.west, b.west) AND x < least(a.east, b.east)
), slabs AS (
    SELECT q, x, lead(x) OVER (PARTITION BY q ORDER BY x) - x AS width,
           floor(x / 200)::BIGINT AS stripe
    FROM cuts
), gaps AS (
    SELECT q, width * (lead(y) OVER upwards - y) AS area,
           sum(if(side = 1, step, 0)) OVER upwards > 0
               AND sum(if(side = sides, step, 0)) OVER upwards > 0 AS inside
    FROM (
        SELECT *, y1 + (x - x1 + width / 2) * slope AS y
        FROM slabs JOIN edges USING (q, stripe)
        WHERE west <= x AND x < east
    )
    WINDOW upwards AS (PARTITION BY q, x ORDER BY y)
)
SELECT question, subject, partner, coalesce(sum(area) FILTER (inside), 0) AS area
FROM questions LEFT JOIN gaps USING (q)
GROUP BY ALL
