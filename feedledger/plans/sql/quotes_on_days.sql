SELECT * FROM stored_quotes WHERE dt_referencia::DATE IN (DATE '2025-05-31', DATE '2025-06-30', DATE '2025-07-31')
