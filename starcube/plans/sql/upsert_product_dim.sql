WITH source AS (FROM known_articles WHERE sound)
SELECT productid, category, family, class, price::DOUBLE AS price, article, 'kept' AS action
FROM productdim ANTI JOIN source USING (article)
UNION ALL
SELECT productid, s.category, s.family, s.class, s.price, article,
       if((s.category, s.family, s.class, s.price) = (d.category, d.family, d.class, d.price),
          'unchanged', 'updated')
FROM productdim d JOIN source s USING (article)
UNION ALL
SELECT (SELECT coalesce(max(productid), 0) FROM productdim) + row_number() OVER (ORDER BY article),
       category, family, class, price, article, 'inserted'
FROM source ANTI JOIN productdim USING (article)
