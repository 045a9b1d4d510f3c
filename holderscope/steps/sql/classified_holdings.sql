-- uses: tagged_holdings
SELECT * FROM tagged_holdings WHERE tqi IN ('DED', 'QIX', 'TRA')
