SELECT name, a.articleid, productgroupid, preis::DOUBLE AS preis,
       count(*) OVER (PARTITION BY name) AS candidates
FROM articleid a
WHERE name IS NOT NULL
QUALIFY a.articleid = max(a.articleid) OVER (PARTITION BY name)
