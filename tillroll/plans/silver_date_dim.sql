WITH t AS (
  SELECT CAST(d_date_sk AS VARCHAR) AS d_date_sk, trim(d_date) AS s
  FROM date_dim
  WHERE d_date_sk IS NOT NULL
)
SELECT
  d_date_sk,
  CASE WHEN regexp_full_match(s, '([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ T].*)?') THEN
    TRY_CAST(regexp_extract(s, '^([0-9]{4})', 1) || '-'
             || lpad(COALESCE(NULLIF(regexp_extract(s, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-'
             || lpad(COALESCE(NULLIF(regexp_extract(s, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
             AS DATE)
  END AS d_date
FROM t
