-- Every raw catalogue row with what the product rules derive from it.
SELECT * EXCLUDE (size),
       CASE WHEN regexp_matches(lower(detail), 'cola') THEN 'Cola'
            WHEN regexp_matches(lower(detail), 'beer|cerveza') THEN 'Beer'
            WHEN regexp_matches(lower(detail), 'soda|gaseosa') THEN 'Soda'
            WHEN regexp_matches(lower(detail), 'juice|jugo') THEN 'Juices'
            WHEN regexp_matches(lower(detail), 'energy|monster|red bull') THEN 'Energy Drinks'
            ELSE 'Otros' END AS category,
       coalesce(['Botella 1L', 'Botella 2L', 'Botella 670cm3', 'Lata 330cm3', 'Lata 500cm3'][size],
                left(trim(package, ' '), 50)) AS presentation,
       CASE WHEN regexp_matches(lower(package), 'l|670') THEN 'Botella'
            WHEN regexp_matches(lower(package), 'can|330|500') THEN 'Lata'
            ELSE 'No Especificado' END AS container,
       coalesce(regexp_matches(lower(detail), 'diet|zero|light'), false) AS is_diet,
       coalesce([1, 2, 0.67, 0.33, 0.5][size], 0)::DECIMAL(10, 3) AS capacity_litres
FROM (
    SELECT *,
           list_position([regexp_matches(lower(package), pattern, 's')
                          FOR pattern IN ['1.*l', '2.*l', '670.*(cm3|cc)', '330.*(cm3|cc)',
                              '500.*(cm3|cc)']],
                         true) AS size
    FROM raw_products
)
