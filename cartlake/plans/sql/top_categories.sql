SELECT * FROM category_revenue ORDER BY receita DESC NULLS LAST, categoria NULLS LAST LIMIT 10
