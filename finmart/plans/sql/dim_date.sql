SELECT strftime(member::DATE, '%Y%m%d')::INT AS date_id, member::DATE AS calendar_date,
       year(calendar_date)::INT AS year_no, month(calendar_date)::INT AS month_no,
       day(calendar_date)::INT AS day_no, first_batch
FROM members
WHERE dimension = 'dim_date'
