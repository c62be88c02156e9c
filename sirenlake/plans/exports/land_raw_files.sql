SELECT file_id, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, count(*) AS line_count
FROM export_lines
GROUP BY file_id
