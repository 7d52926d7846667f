SELECT *, median(qtd) OVER (PARTITION BY feed_id ORDER BY quote_date ROWS BETWEEN 10 PRECEDING
   AND 1 PRECEDING) AS usual_qtd,
       if(qtd < 0.75 * usual_qtd, 'nvalido', 'valido') AS verdict
FROM (SELECT feed_id, dt_referencia::DATE AS quote_date, count(*) AS qtd FROM stored_quotes GROUP BY ALL)
WHERE quote_date IS NOT NULL
