SELECT * FROM category_revenue
