WITH fates AS (
    SELECT sheet, month, amount,
           if(arrival IN (SELECT arrival FROM newest), amount, 0) AS kept,
           if(complete, 0, amount) AS refused
    FROM staged
    WHERE fact <> 'fact_targets'
)
SELECT sheet, month, $total(amount) AS staged_amount, $total(kept) AS loaded_amount,
       $total(amount - kept - refused) AS superseded_amount, $total(refused) AS rejected_amount
FROM fates
GROUP BY ALL
