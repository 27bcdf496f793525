-- uses: final_figures
WITH paired AS (
    FROM (SELECT product_base_id, deal_name, month_start, sale_month, revenue AS later FROM final_figures)
    FULL JOIN (
        SELECT product_base_id, deal_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, revenue AS earlier
        FROM final_figures
    ) USING (product_base_id, deal_name, month_start)
    WHERE month_start IS NOT NULL
)
SELECT deal_name, max(sale_month) AS sale_month, sum(later)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS previous_revenue,
    CASE WHEN sum(earlier) > 0 THEN (sum(later) - sum(earlier)) / sum(earlier) END AS growth,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS entered_revenue,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS left_revenue,
    coalesce(sum(later::DECIMAL(28, 2) - earlier), 0)::DECIMAL(28, 2) AS continuing_change
FROM paired GROUP BY deal_name, month_start HAVING count(later) > 0
