SELECT sheet, column_name, raw_text, count(*) AS row_count, month_first AS parsed_at,
       day_first AS parsed_day_first, month_first IS DISTINCT FROM day_first AS ambiguous
FROM date_cells LEFT JOIN date_texts USING (raw_text)
WHERE raw_text IS NOT NULL
GROUP BY ALL
