SELECT slot, article FROM first_articles
