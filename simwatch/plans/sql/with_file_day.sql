SELECT day, day + 1 AS file_day, strftime(day + 1, '%Y%m%d') AS file_day_text FROM days
