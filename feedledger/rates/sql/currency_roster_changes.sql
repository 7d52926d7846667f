WITH steps AS (
  SELECT *, lag(quote_date) OVER days AS previous_date, lag(roster) OVER days AS previous_roster
  FROM (SELECT feed_id, dt_referencia::DATE AS quote_date, list(DISTINCT co_moeda) AS roster FROM stored_quotes
        GROUP BY ALL)
  WHERE quote_date IS NOT NULL WINDOW days AS (PARTITION BY feed_id ORDER BY quote_date)
)
SELECT feed_id, quote_date, co_moeda, previous_date,
       if(list_contains(roster, co_moeda), 'joined', 'left') AS change_kind
FROM (SELECT *, unnest(roster || previous_roster) AS co_moeda FROM steps)
WHERE list_contains(roster, co_moeda) <> list_contains(previous_roster, co_moeda)
