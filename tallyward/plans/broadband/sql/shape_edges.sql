-- The edges of all usable shapes in Web Mercator. kind is 'district' or 'feature'. Multiplied by
-- sense, every shell runs anticlockwise and every hole clockwise.
WITH shapes AS (
    SELECT 'district' AS kind, object_id AS id, srid, geom FROM districts
    UNION ALL
    SELECT 'feature', feature_id, srid, geom FROM broadband_coverage
), rings AS (
    SELECT kind, id, srid, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
           unnest(polygon) AS ring
    FROM (
        SELECT kind, id, srid, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon
        FROM shapes
    )
    WHERE srid IN (3857, 4326)
), points AS (
    SELECT kind, id, polygon_no, ring_no, point_no,
           CASE srid WHEN 4326 THEN 6378137 * radians(point.x) ELSE point.x END AS x1,
           CASE srid WHEN 4326 THEN 6378137 * ln(tan(pi() / 4 + radians(point.y) / 2)) ELSE point.y
           END AS y1
    FROM (
        SELECT * EXCLUDE ring, generate_subscripts(ring, 1) AS point_no, unnest(ring) AS point
        FROM rings
    )
), edges AS (
    SELECT *, lead(x1, 1, x1) OVER ring AS x2, lead(y1, 1, y1) OVER ring AS y2,
           first(y1) OVER ring AS base
    FROM points
    WINDOW ring AS (PARTITION BY kind, id, polygon_no, ring_no ORDER BY point_no)
)
SELECT * EXCLUDE base, least(x1, x2) AS west, greatest(x1, x2) AS east,
       least(y1, y2) AS south, greatest(y1, y2) AS north, (y2 - y1) / nullif(x2 - x1, 0) AS slope,
       (x1 - x2) * ((y1 - base) + (y2 - base)) / 2 AS strip,
       if(ring_no = 1, 1, -1)
           * sign(sum(strip) OVER (PARTITION BY kind, id, polygon_no, ring_no)) AS sense
FROM edges
