-- uses: position_changes
SELECT
    permno,
    rdate,
    count(*) FILTER (trade_type IN ('opened', 'increased')) AS buyers,
    count(*) FILTER (trade_type IN ('closed', 'decreased')) AS sellers,
    count(*) FILTER (trade_type = 'opened') AS opened_count,
    count(*) FILTER (trade_type = 'closed') AS closed_count,
    sum(greatest(shares_now - shares_before, 0)) AS shares_bought,
    sum(greatest(shares_before - shares_now, 0)) AS shares_sold
FROM position_changes
GROUP BY permno, rdate
