SELECT data, year(data) AS ano, month(data) AS mes, day(data) AS dia, strftime(data, '%Y-%m') AS ano_mes,
       dayname(data) AS dia_semana, quarter(data) AS trimestre
FROM trading_days
ORDER BY data
