WITH split AS $split_rows,
training AS (SELECT * FROM split WHERE NOT is_test),
scored AS (
    SELECT
        slow_response AS label,
        coalesce(share, (SELECT sum(slow_response) / count(*) FROM training)) AS score
    FROM split
    LEFT JOIN (SELECT typ_desc, sum(slow_response) / count(*) AS share FROM training GROUP BY ALL)
        USING (typ_desc)
    WHERE is_test
)
SELECT
    (SELECT count(*) FROM training) AS train_rows,
    count(*) AS test_rows,
    (
        SELECT avg((sign(slow.score - fast.score) + 1) / 2)
        FROM scored slow JOIN scored fast ON slow.label > fast.label
    ) AS auc,
    avg((score - label) ** 2) AS brier,
    avg(((score > 0.5) = (label = 1))::INT) AS accuracy
FROM scored
