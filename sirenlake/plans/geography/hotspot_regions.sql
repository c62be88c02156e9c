WITH RECURSIVE cells AS (
    SELECT
        try_cast(geo_cd_x AS INT) // 1000 AS cell_x,
        try_cast(geo_cd_y AS INT) // 1000 AS cell_y,
        count(*) AS incidents
    FROM $parsed_incidents
    WHERE is_located
    GROUP BY ALL
), dense AS (
    SELECT * FROM cells QUALIFY incidents * count(*) OVER () >= 2 * sum(incidents) OVER ()
), reachable (cell_x, cell_y, incidents, to_x, to_y, to_incidents) AS (
    SELECT *, * FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.incidents, d.*
    FROM reachable r
    JOIN dense d
        ON d.cell_x BETWEEN to_x - 1 AND to_x + 1 AND d.cell_y BETWEEN to_y - 1 AND to_y + 1
)
SELECT
    cell_x,
    cell_y,
    incidents,
    min(to_x) AS region_x,
    first(to_y ORDER BY to_x, to_y) AS region_y,
    count(*) AS region_cells,
    sum(to_incidents)::BIGINT AS region_incidents
FROM reachable
GROUP BY ALL
