SELECT *, dayname(purchase_date) AS weekday FROM order_purchase_dates
