-- over: retail_layers
, texts AS (
  SELECT 'product' AS item_type, trim(product_id) AS item_id,
    concat_ws(' ', product_id, product_name, categories, category, sub_category, brand) AS text FROM silver_products
  UNION ALL SELECT 'vendor', vendor_id, concat_ws(' ', vendor_id, vendor_name) FROM silver_vendors
),
postings AS (
  SELECT DISTINCT item_type, item_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word FROM texts
),
lengths AS (
  SELECT item_type, item_id, count(word) AS l FROM (SELECT DISTINCT item_type, item_id FROM texts)
  LEFT JOIN postings USING (item_type, item_id) GROUP BY ALL
),
totals AS (SELECT count(*) AS n, avg(l) AS a FROM lengths),
holders AS (SELECT word, count(*) AS h FROM postings GROUP BY 1),
asked AS (SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{Nd}]+'))) AS word FROM user_questions),
scores AS (
  SELECT question_id, item_type, item_id, round(sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 / (1.3 + 0.9 * l / a)), 6) AS score
  FROM asked JOIN postings USING (word) JOIN holders USING (word) JOIN lengths USING (item_type, item_id), totals GROUP BY ALL
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, item_type, item_id) AS rank, item_type, item_id, score
FROM scores QUALIFY rank <= 12
