-- uses: quality_report
SELECT (SELECT count(*) FROM stg_erp_raw) AS row_count, 20 AS col_count,
       count(*) FILTER (status = 'PASS') AS passes,
       count(*) FILTER (status = 'WARN') AS warnings,
       count(*) FILTER (status = 'FAIL' AND severity = 'Critical') AS critical_failures,
       if(critical_failures > 0, 'FAIL', 'PASS') AS gate
FROM quality_report
