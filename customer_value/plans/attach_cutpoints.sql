-- Every customer's metrics beside the four cut points of 2022-09-25.
WITH m AS (SELECT id_customer, CAST(date_diff('day', max(order_date), DATE '2022-09-25') AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(sales_ar) AS DECIMAL(28, 2)) AS monetary
FROM order_summary WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
GROUP BY id_customer),
r_ranked AS (SELECT recency, row_number() OVER (ORDER BY recency) AS rn, count(*) OVER () AS n FROM m),
m_ranked AS (SELECT monetary, row_number() OVER (ORDER BY monetary) AS rn, count(*) OVER () AS n FROM m WHERE monetary IS NOT NULL),
cuts AS (
    SELECT (SELECT max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN recency END) FROM r_ranked) AS r33,
           (SELECT max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN recency END) FROM r_ranked) AS r67,
           (SELECT max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN monetary END) FROM m_ranked) AS m33,
           (SELECT max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN monetary END) FROM m_ranked) AS m67
)
SELECT id_customer, recency, frequency, monetary, r33, r67, m33, m67 FROM m CROSS JOIN cuts
