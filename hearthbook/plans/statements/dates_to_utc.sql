-- uses: written_dates
SELECT file_id, record_no, column_name, account, raw_value,
       (wall - to_minutes(coalesce(offset_minutes, 0))
             + to_hours(if(month(wall) BETWEEN 4 AND 10, 4, 5))) AT TIME ZONE 'UTC' AS instant
FROM written_dates
