-- uses: row_verdicts
SELECT "check", severity, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed,
       coalesce(round_even(100 * passed / nullif(passed + failed, 0) * 100, 0) / 100, 0) AS pass_rate,
       if(failed = 0, 'PASS', 'FAIL') AS status,
       if("check" = 'ORDER_ID unique', failed || ' duplicates found', '') AS note
FROM row_verdicts
WHERE row_no IS NOT NULL
GROUP BY "check", severity
