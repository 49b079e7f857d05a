-- files sent again under another name, by identical content checksum
SELECT content_md5, list_sort(list(DISTINCT file_name)) AS files,
       arg_min(file_name, (announced_at, file_name)) AS first_file,
       count(DISTINCT file_name) - 1 AS copies
FROM (SELECT DISTINCT * FROM landing_files)
GROUP BY content_md5 HAVING count(DISTINCT file_name) >= 2
