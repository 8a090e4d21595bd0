SELECT feature, arg_min(bin, (abs(bin_price - 300.0), bin)) AS bin, arg_min(bin_value, (abs(bin_price - 300.0), bin)) AS bin_value
FROM {{bin_profile}} p WHERE bin_price IS NOT NULL GROUP BY feature
