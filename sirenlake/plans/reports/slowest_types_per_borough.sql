SELECT
    boro_nm,
    row_number() OVER (PARTITION BY boro_nm ORDER BY avg(seconds) DESC, typ_desc)::INT AS slow_rank,
    typ_desc,
    count(*) AS incidents,
    avg(seconds) AS avg_seconds,
    avg(slow_response) AS slow_share
FROM $clean_rows
GROUP BY boro_nm, typ_desc
HAVING count(*) >= 10
QUALIFY slow_rank <= 5
