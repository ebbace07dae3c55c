WITH parsed AS (
  SELECT
    CAST(i_item_sk AS VARCHAR) AS i_item_sk,
    i_item_id,
    CASE WHEN regexp_full_match(i_rec_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(i_rec_start_date AS DATE) END AS i_rec_start_date,
    CASE WHEN regexp_full_match(i_rec_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(i_rec_end_date AS DATE) END AS i_rec_end_date,
    i_item_desc,
    COALESCE(CASE WHEN regexp_full_match(trim(i_current_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i_current_price) AS DOUBLE) END, 0.0) AS i_current_price,
    COALESCE(CASE WHEN regexp_full_match(trim(i_wholesale_cost), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i_wholesale_cost) AS DOUBLE) END, 0.0) AS i_wholesale_cost,
    CAST(i_brand_id AS VARCHAR) AS i_brand_id,
    i_brand,
    CAST(i_class_id AS VARCHAR) AS i_class_id,
    i_class,
    CAST(i_category_id AS VARCHAR) AS i_category_id,
    i_category,
    CAST(i_manufact_id AS VARCHAR) AS i_manufact_id,
    i_manufact,
    COALESCE(CASE WHEN regexp_full_match(trim(i_size), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(i_size) AS DOUBLE) END, 0.0) AS i_size,
    i_formulation,
    i_color,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(CAST(i_units AS VARCHAR)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(CAST(i_units AS VARCHAR)), '^[+-]?[0-9]+') AS INTEGER) END, 0) AS INTEGER) AS i_units,
    i_container,
    CAST(i_manager_id AS VARCHAR) AS i_manager_id,
    i_product_name
  FROM item
)
SELECT * FROM parsed
WHERE i_current_price >= 0 AND i_wholesale_cost >= 0 AND i_size >= 0 AND i_units >= 0
  AND i_rec_start_date <= i_rec_end_date
  AND i_item_sk IS NOT NULL AND i_category_id IS NOT NULL AND i_manufact_id IS NOT NULL AND i_manager_id IS NOT NULL
