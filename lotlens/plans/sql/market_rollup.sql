SELECT * FROM {{rollup}} r
