SELECT
    CASE
        WHEN closed_at IS NOT NULL THEN 3
        WHEN arrived_at IS NOT NULL THEN 2
        WHEN dispatched_at IS NOT NULL THEN 1
        ELSE 0
    END AS stage,
    [entered_at, dispatched_at, arrived_at, closed_at][stage + 1] AS reported_at,
    date_diff('microsecond', reported_at, received_at) / 60e6 AS minutes
FROM $usable_messages
