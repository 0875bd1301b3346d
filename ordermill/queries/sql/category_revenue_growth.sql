-- uses: priced_history
WITH monthly AS (
    SELECT category, order_month, date_trunc('month', order_date) AS start,
           sum(sales_revenue)::DECIMAL(20, 2) AS revenue
    FROM priced_history GROUP BY ALL
)
SELECT this.category, this.order_month, this.revenue,
       coalesce(a_month.revenue, 0) AS previous_month_revenue,
       coalesce(a_year.revenue, 0) AS previous_year_revenue,
       (this.revenue - a_month.revenue) / nullif(a_month.revenue, 0) AS month_growth,
       (this.revenue - a_year.revenue) / nullif(a_year.revenue, 0) AS year_growth,
       (sum(this.revenue) OVER (PARTITION BY this.category, year(this.start) ORDER BY this.start))
           ::DECIMAL(20, 2) AS year_to_date_revenue
FROM monthly AS this
LEFT JOIN monthly AS a_month
  ON a_month.category = this.category AND a_month.start = this.start - INTERVAL 1 MONTH
LEFT JOIN monthly AS a_year
  ON a_year.category = this.category AND a_year.start = this.start - INTERVAL 1 YEAR
