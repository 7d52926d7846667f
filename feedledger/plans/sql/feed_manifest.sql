SELECT feed_id, day::DATE AS run_date, strftime(day, '%Y-%m-%d') AS date_iso, strftime(day, '%Y%m%d') AS date_compact,
       date_compact || '.csv' AS no_arquivo, base_url || no_arquivo AS url,
       EXISTS (FROM quote_fetches q WHERE q.feed_id = feeds.feed_id AND q.run_date = day
          AND http_status = 200) AS arrived
FROM feeds JOIN generate_series(DATE '2025-08-01', DATE '2025-08-31', INTERVAL 1 DAY) days(day) ON day >= start_date
