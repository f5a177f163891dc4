-- Every fact once for each of the 64 positions.
SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS time_level,
       unnest([year::VARCHAR, quarter::VARCHAR, month::VARCHAR, day::VARCHAR]) AS time_member
FROM (SELECT *, unnest(['category', 'family', 'class', 'article']) AS product_level,
             unnest([category, family, class, article]) AS product_member
      FROM (SELECT *, unnest(['land', 'region', 'state', 'shop']) AS location_level,
                   unnest([land, region, state, shop]) AS location_member
            FROM star))
