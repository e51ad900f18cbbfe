-- uses: row_verdicts
SELECT row_no, "check", severity, order_id, sap_batch_id
FROM row_verdicts
WHERE row_no IS NOT NULL AND NOT passes
