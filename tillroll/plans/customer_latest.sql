WITH parsed AS (
  SELECT
    CAST(c_customer_sk AS VARCHAR) AS c_customer_sk,
    c_customer_id,
    CAST(c_current_cdemo_sk AS VARCHAR) AS c_current_cdemo_sk,
    CAST(c_current_hdemo_sk AS VARCHAR) AS c_current_hdemo_sk,
    CAST(c_current_addr_sk AS VARCHAR) AS c_current_addr_sk,
    CAST(c_first_shipto_date_sk AS VARCHAR) AS c_first_shipto_date_sk,
    CAST(c_first_sales_date_sk AS VARCHAR) AS c_first_sales_date_sk,
    CAST(c_last_review_date AS VARCHAR) AS c_last_review_date_sk,
    c_salutation, c_first_name, c_last_name, c_preferred_cust_flag,
    CAST(TRY_STRPTIME(lpad(CAST(c_birth_day AS VARCHAR), 2, '0') || lpad(CAST(c_birth_month AS VARCHAR), 2, '0')
                      || CAST(c_birth_year AS VARCHAR), '%d%m%Y') AS DATE) AS DOB,
    c_birth_country, c_login, c_email_address,
    c_first_sales_date_sk AS first_sales_number
  FROM customer_dim
  WHERE c_customer_sk IS NOT NULL AND c_current_cdemo_sk IS NOT NULL AND c_current_hdemo_sk IS NOT NULL
    AND c_current_addr_sk IS NOT NULL AND c_first_shipto_date_sk IS NOT NULL AND c_first_sales_date_sk IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY c_customer_sk
    ORDER BY first_sales_number DESC NULLS LAST, c_customer_id ASC NULLS FIRST, c_current_cdemo_sk ASC NULLS FIRST,
             c_current_hdemo_sk ASC NULLS FIRST, c_current_addr_sk ASC NULLS FIRST,
             c_first_shipto_date_sk ASC NULLS FIRST, c_first_sales_date_sk ASC NULLS FIRST,
             c_last_review_date_sk ASC NULLS FIRST, c_salutation ASC NULLS FIRST, c_first_name ASC NULLS FIRST,
             c_last_name ASC NULLS FIRST, c_preferred_cust_flag ASC NULLS FIRST, DOB ASC NULLS FIRST,
             c_birth_country ASC NULLS FIRST, c_login ASC NULLS FIRST, c_email_address ASC NULLS FIRST) AS rn
  FROM parsed
)
SELECT c_customer_sk, c_customer_id, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk,
       c_first_shipto_date_sk, c_first_sales_date_sk, c_last_review_date_sk, c_salutation, c_first_name,
       c_last_name, c_preferred_cust_flag, DOB, c_birth_country, c_login, c_email_address
FROM ranked WHERE rn = 1
