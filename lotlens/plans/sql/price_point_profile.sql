SELECT * FROM {{price_points}} p
