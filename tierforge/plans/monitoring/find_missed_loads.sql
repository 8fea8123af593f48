WITH slots AS (
    SELECT DISTINCT table_name, cadence, unit, last_due, date_trunc(unit, scheduled_at) AS slot
    FROM load_audit
    JOIN (
        VALUES ('hourly', 'hour', TIMESTAMP '2026-02-26 23:00:00'),
               ('daily', 'day', TIMESTAMP '2026-02-26'),
               ('monthly', 'month', TIMESTAMP '2026-02-01')
    ) AS units(cadence, unit, last_due) USING (cadence)
    WHERE scheduled_at IS NOT NULL
)
SELECT table_name, cadence, slot AS last_slot,
       lead(slot) OVER (PARTITION BY table_name, cadence ORDER BY slot) AS next_slot,
       coalesce(date_diff(unit, slot, next_slot) - 1, date_diff(unit, slot, last_due))
           AS missed_slots
FROM slots
QUALIFY missed_slots > 0
