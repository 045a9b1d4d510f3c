SELECT DISTINCT ncusip AS cusip, permno FROM id_history WHERE ncusip IS NOT NULL AND permno IS NOT NULL
