SELECT
    received_at::DATE - dayofweek(received_at)::INTEGER AS week_start,
    unitCode AS unitcode,
    count(*) AS delivery_count,
    count(*) FILTER (lastTimeUpdated < floor(epoch(received_at))::BIGINT - 604800) AS late_count,
    count(*) FILTER (
        (id || unitCode || type || url || hash || docSignature || "timestamp" || lastTimeUpdated)
        IS NULL
    ) AS incomplete_count
FROM (SELECT DISTINCT * FROM record_deliveries)
GROUP BY 1, 2
