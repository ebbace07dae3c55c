SELECT
  CAST(s_store_sk AS VARCHAR) AS s_store_sk,
  s_store_id, s_store_name, s_city, s_state, s_country,
  CASE WHEN regexp_full_match(trim(s_zip), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(s_zip), '^[+-]?[0-9]+') AS INTEGER) END AS s_zip
FROM store
WHERE s_store_sk IS NOT NULL
