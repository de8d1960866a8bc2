-- Report comments whose file name is exactly YYYY-MM.md, with that month.
SELECT comment_id, factory_code, text,
       make_date(CAST(substr(file_name, 1, 4) AS INTEGER), CAST(substr(file_name, 6, 2) AS INTEGER), 1) AS target_month
FROM report_comments
WHERE regexp_full_match(file_name, '[0-9]{4}-(0[1-9]|1[0-2])\.md')
