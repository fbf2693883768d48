SELECT meter_id, max(datetime) AS last_seen
FROM meter_readings GROUP BY meter_id ORDER BY meter_id
