SELECT business_unit, month, $total(net) AS net_revenue,
       avg(net_revenue) OVER (
           PARTITION BY business_unit ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING
       ) AS moving_average,
       if(count(*) OVER unit > 1,
          regr_slope(net_revenue, year(month) * 12 + month(month)) OVER unit, NULL) AS slope
FROM revenue
GROUP BY business_unit, month
WINDOW unit AS (PARTITION BY business_unit)
