WITH entries (table_name, id, name, has_parent, has_price) AS (
    SELECT 'regionid', t.regionid, name, land IS NOT NULL, true FROM regionid t
    UNION ALL
    SELECT 'stadtid', t.stadtid, name, regionid IN (SELECT p.regionid FROM regionid p), true
    FROM stadtid t
    UNION ALL
    SELECT 'shopid', t.shopid, name, stadtid IN (SELECT p.stadtid FROM stadtid p), true FROM shopid t
    UNION ALL
    SELECT 'productfamilyid', t.productfamilyid, name, category IS NOT NULL, true
    FROM productfamilyid t
    UNION ALL
    SELECT 'productgroupid', t.productgroupid, name,
           productfamilyid IN (SELECT p.productfamilyid FROM productfamilyid p), true
    FROM productgroupid t
    UNION ALL
    SELECT 'articleid', t.articleid, name,
           productgroupid IN (SELECT p.productgroupid FROM productgroupid p), preis IS NOT NULL
    FROM articleid t
), checked AS (
    SELECT table_name, id, name, name IS NULL AS null_name, length(name) > 255 AS long_name,
           count(name) OVER (PARTITION BY table_name, name) > 1 AS repeated_name,
           has_parent IS NOT true AS no_parent, NOT has_price AS no_price
    FROM entries
)
SELECT table_name, id, finding, name
FROM checked
UNPIVOT (applies FOR finding IN (null_name, long_name, repeated_name, no_parent, no_price))
WHERE applies
