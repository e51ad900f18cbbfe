-- uses: row_verdicts
SELECT changed_at::DATE AS day, "check", severity,
       count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed,
       coalesce(round_even(100 * passed / nullif(passed + failed, 0) * 100, 0) / 100, 0) AS pass_rate,
       if(failed = 0, 'PASS', 'FAIL') AS status
FROM row_verdicts
WHERE changed_at IS NOT NULL AND "check" <> 'ORDER_ID unique'
GROUP BY 1, 2, 3
