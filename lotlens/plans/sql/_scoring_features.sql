-- Every garden+component feature scoring computes: five slices, four measures, seven windows.
SELECT s.slice || '_G_C_' || m.measure || '_MA' || CAST(w.n AS VARCHAR) AS name, 'GC' AS family, s.slice, m.measure, w.n
FROM (VALUES ('A_A'), ('T_U'), ('T_P'), ('T_A'), ('O_U')) s(slice)
CROSS JOIN (VALUES ('AP'), ('PD'), ('PQ'), ('IW')) m(measure)
CROSS JOIN (VALUES (1), (2), (3), (4), (5), (10), (15)) w(n)
