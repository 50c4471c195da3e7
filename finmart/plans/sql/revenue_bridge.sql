WITH active AS (
    SELECT client, month, $total(net) AS net, min(month) OVER (PARTITION BY client) AS first_month
    FROM revenue
    GROUP BY client, month
),
moves AS (
    SELECT coalesce(this.month, (prior.month + INTERVAL 1 MONTH)::DATE) AS month,
           prior.net AS opening, this.net AS closing,
           if(this.month = this.first_month, closing, 0) AS won,
           if(opening IS NULL AND this.month > this.first_month, closing, 0) AS won_back,
           if(closing IS NULL, opening, 0) AS lost
    FROM active this
    FULL JOIN active prior
        ON this.client = prior.client AND this.month = prior.month + INTERVAL 1 MONTH
)
SELECT month, $total(opening) AS previous_net, $total(won) AS new_net,
       $total(won_back) AS returning_net, $total(closing - opening) AS continuing_change,
       $total(lost) AS lost_net, $total(closing) AS net_revenue
FROM moves
GROUP BY month
