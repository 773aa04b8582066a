-- uses: kpi_by_department, reorder_by_department
WITH ranked AS (
    SELECT
        department, items_sold, kpis.reorder_rate_pct,
        (row_number() OVER (ORDER BY items_sold DESC, department))::INT AS volume_rank,
        round(10 * kpis.reorder_rate_pct) AS tenths,
        if(volume_rank <= 12, tenths, NULL) AS top_tenths,
        loyalty.reorder_rate_pct >= 60 AS at_least_60
    FROM kpi_by_department AS kpis JOIN reorder_by_department AS loyalty USING (department)
)
SELECT
    department, volume_rank,
    items_sold / 1000 AS items_k,
    reorder_rate_pct,
    avg(tenths) OVER () / 10 AS mean_all_pct,
    avg(top_tenths) OVER () / 10 AS mean_top12_pct,
    tenths > avg(tenths) OVER () AS above_mean,
    top_tenths > avg(top_tenths) OVER () AS above_top12_mean,
    at_least_60
FROM ranked
