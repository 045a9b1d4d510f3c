-- uses: security_flows
WITH traded AS (
    SELECT
        permno,
        rdate,
        buyers,
        buyers + sellers AS n,
        sum(buyers) OVER (PARTITION BY rdate) / sum(buyers + sellers) OVER (PARTITION BY rdate) AS p
    FROM security_flows
), outcomes AS (
    SELECT *, unnest(generate_series(0, n)) AS k FROM traded WHERE n >= 5
)
SELECT
    permno,
    rdate,
    n AS traders,
    p AS market_buy_share,
    abs(buyers / n - p) AS imbalance,
    sum(
        CASE WHEN p IN (0, 1) THEN 0 ELSE abs(k / n - p) * exp(
            lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(p) + (n - k) * ln(1 - p)
        ) END
    ) AS expected_imbalance,
    imbalance - expected_imbalance AS herding
FROM outcomes
GROUP BY permno, rdate, buyers, n, p
