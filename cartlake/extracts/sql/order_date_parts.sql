SELECT line_no, order_id, year(purchase_date) AS ano, month(purchase_date) AS mes, day(purchase_date) AS dia,
       quarter(purchase_date) AS trimestre
FROM order_purchase_dates
