SELECT * FROM {{band_means}} b
