-- Normal forms (trimmed, ASCII lower case) shared by two or more raw customer keys.
WITH k AS (
    SELECT id_customer,
           translate(regexp_replace(id_customer, '^\s+|\s+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm_key,
           count(*) AS n
    FROM order_summary WHERE id_customer IS NOT NULL GROUP BY id_customer
)
SELECT norm_key, CAST(count(*) AS BIGINT) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM k GROUP BY norm_key HAVING count(*) >= 2
