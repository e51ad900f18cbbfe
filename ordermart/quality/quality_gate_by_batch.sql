-- uses: row_verdicts
WITH checks AS (
    SELECT sap_batch_id, "check", severity, count(*) AS row_count,
           if("check" = 'ORDER_ID unique', count(DISTINCT [order_id]) < count(*),
              count(*) FILTER (NOT passes) > 0) AS fails
    FROM row_verdicts
    WHERE row_no IS NOT NULL
    GROUP BY sap_batch_id, "check", severity
)
SELECT sap_batch_id, row_count,
       (count(*) FILTER (NOT fails))::INTEGER AS checks_passed,
       (count(*) FILTER (fails AND severity = 'Critical'))::INTEGER AS critical_failures,
       (count(*) FILTER (fails AND severity = 'High'))::INTEGER AS high_failures,
       coalesce(string_agg("check", '|' ORDER BY "check") FILTER (fails), '') AS failed_checks,
       if(critical_failures > 0, 'FAIL', 'PASS') AS gate
FROM checks
GROUP BY sap_batch_id, row_count
