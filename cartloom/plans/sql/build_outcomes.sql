-- uses: folder_figures, load_staging_strict
-- How far the gated build gets in each folder. Its exports are checked against their own definitions.
WITH loads AS (
    SELECT folder, bool_or(status = 'missing') AS incomplete, bool_and(status = 'loaded') AS staged
    FROM load_staging_strict
    GROUP BY ALL
),
checked AS (
    SELECT
        folder, fact_rows, customer_rows,
        len(list_filter([
            repeated_orders, bad_hours, bad_days, without_user, without_name,
            bad_places, bad_flags, without_aisle, without_department
        ], lambda violations: violations > 0))::INT AS failed_checks
    FROM folder_figures JOIN loads USING (folder)
    WHERE rules = 'strict' AND staged
)
SELECT
    folder,
    CASE
        WHEN incomplete THEN 'missing_input'
        WHEN NOT staged THEN 'load_failed'
        WHEN failed_checks > 0 THEN 'gate_failed'
        ELSE 'built'
    END AS status,
    (status <> 'built')::INT AS exit_code,
    failed_checks, fact_rows, customer_rows
FROM loads LEFT JOIN checked USING (folder)
