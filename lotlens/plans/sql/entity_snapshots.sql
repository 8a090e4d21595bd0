SELECT * FROM {{snapshots}} s
