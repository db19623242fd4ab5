SELECT CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS n_passed,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS n_failed,
       count(*) FILTER (WHERE NOT passed) = 0 AS passed
FROM quality_contract_run
