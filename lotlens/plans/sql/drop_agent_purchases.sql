SELECT * FROM {{competitors}} c
