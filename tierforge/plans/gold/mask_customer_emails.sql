SELECT role_name, customer_id, effective_date,
       CASE WHEN role_name = 'SYSADMIN' THEN email
            ELSE 'MASKED: ' || email[:2] || '****@' || regexp_extract(email, '@([^@]*)', 1)
       END AS email
FROM (SELECT *, unnest(['ANALYST', 'BI_USER', 'SYSADMIN']) AS role_name FROM silver_customers)
