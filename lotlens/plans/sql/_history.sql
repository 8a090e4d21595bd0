-- Purchase history strictly before the run date.
SELECT * FROM {{master}} m WHERE date < TIMESTAMP '2024-07-01'
