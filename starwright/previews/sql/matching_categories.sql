-- All categories whose keywords each description contains.
SELECT detail, count(*) AS row_count,
       concat_ws(',', if(regexp_matches(lower(detail), 'cola'), 'Cola', NULL),
                      if(regexp_matches(lower(detail), 'beer|cerveza'), 'Beer', NULL),
                      if(regexp_matches(lower(detail), 'soda|gaseosa'), 'Soda', NULL),
                      if(regexp_matches(lower(detail), 'juice|jugo'), 'Juices', NULL),
                      if(regexp_matches(lower(detail), 'energy|monster|red bull'), 'Energy Drinks',
                          NULL)) AS categories
FROM raw_products
GROUP BY detail
