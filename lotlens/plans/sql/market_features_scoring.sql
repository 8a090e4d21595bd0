SELECT * FROM {{scoring_market}} x
