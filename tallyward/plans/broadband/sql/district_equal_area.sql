-- District areas in Web Mercator and in the state's Albers projection.
-- uses: shape_edges, shape_boxes
WITH points AS (
    SELECT id, polygon_no, ring_no, point_no,
           (sin(radians(29.5)) + sin(radians(37.5))) / 2 AS n,
           cos(radians(29.5)) ** 2 + 2 * n * sin(radians(29.5)) AS c,
           6371007 * sqrt(c - 2 * n * tanh(y1 / 6378137)) / n AS rho,
           n * (x1 / 6378137 + radians(146)) AS theta,
           rho * sin(theta) AS x,
           6371007 * sqrt(c - 2 * n * sin(radians(27))) / n - rho * cos(theta) AS y
    FROM shape_edges
    WHERE kind = 'district'
), rings AS (
    SELECT id, if(ring_no = 1, 1, -1) * abs(sum(strip)) AS ring_area,
           min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north
    FROM (
        SELECT *, (lead(x) OVER ring - x) * (lead(y) OVER ring + y - 2 * first(y) OVER ring)
                   / 2 AS strip
        FROM points
        WINDOW ring AS (PARTITION BY id, polygon_no, ring_no ORDER BY point_no)
    )
    GROUP BY id, polygon_no, ring_no
)
SELECT object_id, cd_code, area AS mercator_area, sum(ring_area) AS albers_area,
       min(west) AS min_x, min(south) AS min_y, max(east) AS max_x, max(north) AS max_y
FROM districts
LEFT JOIN shape_boxes ON kind = 'district' AND shape_boxes.id = object_id
LEFT JOIN rings ON rings.id = object_id
GROUP BY ALL
