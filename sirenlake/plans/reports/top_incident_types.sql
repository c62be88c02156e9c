SELECT typ_desc, count(*) AS frequency
FROM raw_incidents
WHERE typ_desc <> ''
GROUP BY ALL
ORDER BY frequency DESC, typ_desc
LIMIT 10
