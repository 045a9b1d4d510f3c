-- uses: adjusted_holdings
SELECT * FROM adjusted_holdings WHERE shares_adj > 0
