SELECT column_name, non_null_count, non_null_count > 0 AND bad = 0 AS convertible,
  CASE WHEN non_null_count > 0 AND bad = 0 AND frac = 0 THEN 'bigint'
       WHEN non_null_count > 0 AND bad = 0 THEN 'double' END AS inferred_type
FROM (
  SELECT c.pos, c.column_name, COUNT(c.v) AS non_null_count,
    COUNT(*) FILTER (WHERE c.v IS NOT NULL AND NOT regexp_full_match(trim(c.v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad,
    COUNT(*) FILTER (WHERE c.v IS NOT NULL AND NOT (regexp_full_match(trim(c.v), '[+-]?[0-9]+')
                                                    AND TRY_CAST(trim(c.v) AS BIGINT) IS NOT NULL)) AS frac
  FROM (
    SELECT 1 AS pos, 'product_id' AS column_name, product_id AS v FROM bronze_products
    UNION ALL SELECT 2, 'product_name', product_name FROM bronze_products
    UNION ALL SELECT 3, 'categories', categories FROM bronze_products
    UNION ALL SELECT 4, 'category', category FROM bronze_products
    UNION ALL SELECT 5, 'sub_category', sub_category FROM bronze_products
    UNION ALL SELECT 6, 'brand', brand FROM bronze_products
    UNION ALL SELECT 7, 'unit_price', unit_price FROM bronze_products
    UNION ALL SELECT 8, 'last_updated', last_updated FROM bronze_products
    UNION ALL SELECT 9, '_rescued_data', _rescued_data FROM bronze_products
    UNION ALL SELECT 10, '_source_file_path', _source_file_path FROM bronze_products
  ) c GROUP BY c.pos, c.column_name
) ORDER BY pos
