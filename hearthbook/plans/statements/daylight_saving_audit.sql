-- uses: written_dates dates_to_utc
-- The summer reading counts if the zone's clock really showed that time then.
SELECT file_id, record_no, column_name, dates_to_utc.raw_value, instant AS rule_instant,
       CASE WHEN offset_minutes IS NOT NULL THEN (wall - to_minutes(offset_minutes)) AT TIME ZONE 'UTC'
            WHEN in_summer AT TIME ZONE 'America/New_York' = wall THEN in_summer
            ELSE wall AT TIME ZONE 'America/New_York' END AS zone_instant,
       (epoch(rule_instant) - epoch(zone_instant))::BIGINT AS error_seconds
FROM (SELECT *, (wall + INTERVAL 4 HOUR) AT TIME ZONE 'UTC' AS in_summer FROM written_dates)
JOIN dates_to_utc USING (file_id, record_no, column_name)
WHERE error_seconds != 0
