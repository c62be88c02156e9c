WITH RECURSIVE calls AS (
    SELECT
        cad_evnt_id AS id,
        typ_desc,
        try_cast(geo_cd_x AS BIGINT) AS x,
        try_cast(geo_cd_y AS BIGINT) AS y,
        epoch(entered_at) AS t
    FROM $parsed_incidents
    WHERE is_located AND trim(cad_evnt_id, ' ') <> '' AND trim(typ_desc, ' ') <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM calls a JOIN calls b USING (typ_desc)
    WHERE a.id <> b.id AND abs(a.t - b.t) <= 900 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 300 ** 2
), reachable (id, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.id = r.other
)
SELECT id AS cad_evnt_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY id
