SELECT * FROM {{offer_checks}} o WHERE reason IS NULL
