-- The districts, area and boundary length of each county and the state. Every district edge is cut
-- where others cross or touch it. A stretch is boundary if no district lies just to its right.
-- uses: shape_edges
WITH edges AS MATERIALIZED (
    SELECT area_level, if(area_level = 'state', '00', left(cd_code, 2)) AS area_code, cd_code,
           if(sense > 0, x1, x2) AS x, if(sense > 0, y1, y2) AS y,
           sense * (x2 - x1) AS dx, sense * (y2 - y1) AS dy, west, east, south, north
    FROM shape_edges
    JOIN districts ON kind = 'district' AND id = object_id,
         (VALUES ('county'), ('state')) AS levels (area_level)
    WHERE (x1, y1) != (x2, y2)
), striped AS MATERIALIZED (
    SELECT *, unnest(range(floor(west / 200)::BIGINT, floor(east / 200)::BIGINT + 1)) AS stripe
    FROM edges
), cuts AS (
    SELECT area_level, area_code, x, y, dx, dy, unnest([0.0, 1.0])::DOUBLE AS share FROM edges
    UNION
    SELECT area_level, area_code, a.x, a.y, a.dx, a.dy,
           ((b.x - a.x) * b.dy - (b.y - a.y) * b.dx) / nullif(a.dx * b.dy - a.dy * b.dx, 0) AS share
    FROM striped AS a JOIN striped AS b USING (area_level, area_code, stripe)
    WHERE a.south <= b.north AND b.south <= a.north AND share BETWEEN 1e-9 AND 1 - 1e-9
), stretches AS (
    SELECT area_level, area_code, x + dx * (share + part / 2) AS mid_x,
           y + dy * (share + part / 2) AS mid_y, dx * part AS across, dy * part AS up,
           mid_x + 1e-6 * dy / sqrt(dx * dx + dy * dy) AS right_x,
           mid_y - 1e-6 * dx / sqrt(dx * dx + dy * dy) AS right_y,
           floor(right_x / 200)::BIGINT AS stripe
    FROM (
        SELECT *, lead(share) OVER edge - share AS part
        FROM cuts
        WINDOW edge AS (PARTITION BY area_level, area_code, x, y, dx, dy ORDER BY share)
    )
    WHERE part > 0
), boundary AS (
    SELECT area_level, area_code, mid_x, mid_y, across, up
    FROM stretches LEFT JOIN striped USING (area_level, area_code, stripe)
    GROUP BY ALL
    HAVING coalesce(sum(sign(dx)) FILTER (
        west <= right_x AND right_x < east AND y + (right_x - x) * dy / dx < right_y
    ), 0) = 0
)
SELECT area_level, area_code, district_count, sum(across * (base - mid_y)) AS area,
       sum(sqrt(across * across + up * up)) AS boundary_length
FROM boundary
JOIN (
    SELECT area_level, area_code, count(DISTINCT cd_code) AS district_count, min(y) AS base
    FROM edges
    GROUP BY ALL
) USING (area_level, area_code)
GROUP BY ALL
