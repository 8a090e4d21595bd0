SELECT * FROM {{bin_profile}} p
