-- Every district row with each shape that it meets, and their common area. A shape is a signed sum
-- of the ground below its edges, so the common area is a signed sum over pairs of edges.
-- uses: shape_edges, shape_boxes
WITH candidates AS (
    SELECT d.id AS object_id, s.kind, s.id, greatest(d.min_x, s.min_x) AS from_x,
           least(d.max_x, s.max_x) AS to_x, greatest(d.min_y, s.min_y) AS base
    FROM shape_boxes AS d
    JOIN shape_boxes AS s
      ON d.min_x <= s.max_x AND s.min_x <= d.max_x AND d.min_y <= s.max_y AND s.min_y <= d.max_y
    WHERE d.kind = 'district'
), near_edges AS MATERIALIZED (
    SELECT c.*, a.* EXCLUDE (kind, id)
    FROM candidates AS c
    JOIN shape_edges AS a ON a.kind = 'district' AND a.id = object_id
    WHERE a.west <= to_x AND from_x <= a.east
), edge_pairs AS (
    SELECT object_id, a.kind, a.id, greatest(a.west, b.west) AS lo, least(a.east, b.east) AS hi,
           a.y1 - base + (lo - a.x1) * a.slope AS a_lo, a.y1 - base + (hi - a.x1) * a.slope AS a_hi,
           b.y1 - base + (lo - b.x1) * b.slope AS b_lo, b.y1 - base + (hi - b.x1) * b.slope AS b_hi,
           a_lo - b_lo AS gap_lo, a_hi - b_hi AS gap_hi,
           if(gap_lo * gap_hi < 0, (gap_lo ** 2 + gap_hi ** 2) / abs(gap_lo - gap_hi),
              abs(gap_lo + gap_hi)) / 2 AS mean_gap,
           a.sense * sign(a.x1 - a.x2) * b.sense * sign(b.x1 - b.x2)
               * (hi - lo) * ((a_lo + a_hi + b_lo + b_hi) / 4 - mean_gap / 2) AS term,
           a.south <= b.north AND b.south <= a.north
               AND ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
                 * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
               AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
                 * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0 AS meet
    FROM near_edges AS a
    JOIN shape_edges AS b ON b.kind = a.kind AND b.id = a.id
    WHERE a.west <= b.east AND b.west <= a.east
)
SELECT object_id, kind, id, if(fsum(term) >= 0.001, fsum(term), 0) AS area
FROM edge_pairs
GROUP BY ALL
HAVING area > 0 OR bool_or(meet)
