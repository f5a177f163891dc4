SELECT a.name AS article, a.articleid, f.category, f.name AS family, g.name AS class,
       a.preis AS price, count(*) OVER (PARTITION BY a.name) AS candidates,
       coalesce(length(a.name) <= 255 AND length(g.name) <= 255 AND length(f.name) <= 255
                AND length(f.category) <= 255 AND a.preis IS NOT NULL, false) AS sound
FROM articleid a
JOIN productgroupid g ON g.productgroupid = a.productgroupid
JOIN productfamilyid f ON f.productfamilyid = g.productfamilyid
WHERE a.name IS NOT NULL
QUALIFY a.articleid = max(a.articleid) OVER (PARTITION BY a.name)
