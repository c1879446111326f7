-- The vertices, bounds and area of all usable shapes.
-- uses: shape_edges
SELECT kind, id, count(*)::INT AS vertex_count, min(x1) AS min_x, min(y1) AS min_y,
       max(x1) AS max_x, max(y1) AS max_y, sum(sense * strip) AS area
FROM shape_edges
GROUP BY ALL
