SELECT slow_response, count(*) AS "count"
FROM $clean_rows
GROUP BY ALL
