SELECT * FROM {{snapshots}} s WHERE date < TIMESTAMP '2024-01-08'
