WITH links (level, member, parent, id) AS (
    SELECT 'region', region, land, locationid FROM locationdim
    UNION ALL SELECT 'state', state, region, locationid FROM locationdim
    UNION ALL SELECT 'shop', shop, state, locationid FROM locationdim
    UNION ALL SELECT 'family', family, category, productid FROM productdim
    UNION ALL SELECT 'class', class, family, productid FROM productdim
    UNION ALL SELECT 'article', article, class, productid FROM productdim
)
SELECT level, member, parent, count(*) AS dimension_rows, max(id) AS newest_id,
       count(*) OVER (PARTITION BY level, member) AS parents
FROM links
GROUP BY level, member, parent
QUALIFY parents > 1
