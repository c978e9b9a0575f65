WITH durations AS (
    SELECT customer_state, unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([epoch(approved) - epoch(purchased), epoch(handed_over) - epoch(approved),
                   epoch(delivered) - epoch(handed_over)])::BIGINT AS duration
    FROM order_details
), sorted AS (
    SELECT customer_state, stage, count(*) FILTER (duration >= 0) AS order_count,
           count(*) FILTER (duration < 0) AS negative_count,
           list(duration ORDER BY duration) FILTER (duration >= 0) AS ascending
    FROM durations
    WHERE duration IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(order_count + 1) // 2] AS median_seconds,
       ascending[(9 * order_count + 9) // 10] AS p90_seconds
FROM sorted
