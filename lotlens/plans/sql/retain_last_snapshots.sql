SELECT family, slice, key1, key2, date FROM {{retained}} r
