SELECT feature, bin, avg(vp) AS bin_price, avg(clipped) AS bin_value
FROM (SELECT feature, bin, clipped, avg(purchased_price_detail) AS vp FROM {{binned}} b GROUP BY ALL) v
GROUP BY feature, bin
