SELECT * FROM {{component_series}} s
