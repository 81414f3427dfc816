SELECT product_id, last_updated, unit, ts, strftime(ts, '%b %Y') AS month_label FROM (
  SELECT product_id, last_updated, unit,
    CASE unit WHEN 'ns' THEN make_timestamp(v // 1000) WHEN 'us' THEN make_timestamp(v)
              WHEN 'ms' THEN make_timestamp(v * 1000) WHEN 's' THEN make_timestamp(v * 1000000) END AS ts
  FROM (SELECT product_id, last_updated, TRY_CAST(last_updated AS BIGINT) AS v,
          CASE WHEN TRY_CAST(last_updated AS BIGINT) > 100000000000000000 THEN 'ns'
               WHEN TRY_CAST(last_updated AS BIGINT) > 100000000000000 THEN 'us'
               WHEN TRY_CAST(last_updated AS BIGINT) > 100000000000 THEN 'ms'
               WHEN TRY_CAST(last_updated AS BIGINT) > 100000000 THEN 's' END AS unit
        FROM bronze_products)
)
