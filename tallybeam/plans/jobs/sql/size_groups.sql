-- A value belongs to the group with above < value <= up_to. An unknown value belongs to the last.
SELECT * FROM (VALUES
    ('-infinity'::DOUBLE, 10000::DOUBLE, '0-10K'), (10000, 25000, '10-25K'), (25000, 50000, '25-50K'),
    (50000, 100000, '50-100K'), (100000, 'infinity'::DOUBLE, '100K+')
) limits (above, up_to, size_group)
