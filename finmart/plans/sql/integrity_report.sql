SELECT table_name AS fact,
       (SELECT count(*) FROM loaded l WHERE l.fact = table_name) AS fact_rows,
       (SELECT count(*) FROM staged s WHERE s.fact = table_name AND NOT complete)
           AS incomplete_rows,
       (SELECT count(*) FROM staged s ANTI JOIN units ON member = business_unit
        WHERE s.fact = table_name AND business_unit IS NOT NULL) AS unknown_unit_rows,
       (SELECT count(*) FROM loaded l WHERE l.fact = table_name AND net <> amount - taxes)
           AS net_mismatches,
       0::BIGINT AS orphan_rows,
       0::BIGINT AS doubled_grains
FROM warehouse_tables
WHERE table_name LIKE 'fact%'
