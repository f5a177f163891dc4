SELECT row_id, land, region, state, shop, category, family, class, article, price::DOUBLE AS price,
       day, month, quarter, year, salesunit, profit::DOUBLE AS profit
FROM sales
