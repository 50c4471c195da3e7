WITH daily AS (
    SELECT $label(centro_custo) AS center, received_at::DATE AS since,
           {'unit': $label(unidade_negocio), 'parent': $label(centro_pai)} AS place
    FROM mapa_centros
    WHERE centro_custo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY center, since ORDER BY received_at DESC, row_id DESC) = 1
),
moves AS (
    SELECT * FROM daily
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY center ORDER BY since NULLS FIRST)
),
periods AS (
    SELECT center, place, row_number() OVER timeline::INT AS version_no,
           if(version_no > 1, since, NULL) AS valid_from, lead(since) OVER timeline AS valid_to
    FROM moves
    WINDOW timeline AS (PARTITION BY center ORDER BY since NULLS FIRST)
)
SELECT center AS cost_center, version_no, place.unit AS business_unit,
       place.parent AS parent_center, valid_from, valid_to, count(row_id) AS cost_rows,
       $total(amount) AS total_costs
FROM periods LEFT JOIN newest ON newest.cost_center = center
    AND coalesce(day >= valid_from, true) AND coalesce(day < valid_to, true)
GROUP BY center, version_no, place, valid_from, valid_to
