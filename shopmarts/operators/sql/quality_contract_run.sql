-- The 18 standard checks in report order.
SELECT CAST(position AS INTEGER) AS position, name, kind, failing_rows = 0 AS passed, failing_rows,
       CAST(NULL AS VARCHAR) AS detail
FROM (
    SELECT row_number() OVER (ORDER BY grp, pos) AS position, name, kind, failing_rows FROM (
        SELECT 1 AS grp, pos, name, 'unique' AS kind, failing_rows
        FROM (SELECT row_number() OVER () AS pos, * FROM (SELECT name, failing_rows FROM check_unique))
        UNION ALL SELECT 2, pos, name, 'not_null', failing_rows
        FROM (SELECT row_number() OVER () AS pos, * FROM (SELECT name, failing_rows FROM check_not_null))
        UNION ALL SELECT 3, pos, name, 'accepted_values', failing_rows
        FROM (SELECT row_number() OVER () AS pos, * FROM (SELECT name, failing_rows FROM check_accepted_values))
        UNION ALL SELECT 4, pos, name, 'relationships', failing_rows
        FROM (SELECT row_number() OVER () AS pos, * FROM (SELECT name, failing_rows FROM check_relationships))
        UNION ALL SELECT 5, pos, name, 'row_count_min', failing_rows
        FROM (SELECT row_number() OVER () AS pos, * FROM (SELECT name, failing_rows FROM check_row_count_min))
        UNION ALL SELECT 6, 1, name, 'freshness', failing_rows FROM check_freshness
    ) AS all_checks
) AS numbered
ORDER BY position
