SELECT permno, ncusip AS cusip, namedt, nameendt
FROM id_history
WHERE ncusip IS NOT NULL AND permno IS NOT NULL
