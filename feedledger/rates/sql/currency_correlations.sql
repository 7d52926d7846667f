-- uses: consensus_rates
WITH steps AS (
  SELECT co_moeda, today.quote_date, ln(today.consensus_rate / yesterday.consensus_rate) AS step
  FROM consensus_rates today JOIN consensus_rates yesterday USING (co_moeda)
  WHERE yesterday.quote_date = today.quote_date - 1
)
SELECT a.co_moeda AS code_a, b.co_moeda AS code_b, count(*) AS common_days,
       if(min(a.step) < max(a.step) AND min(b.step) < max(b.step), corr(a.step, b.step), NULL) AS correlation
FROM steps a JOIN steps b USING (quote_date) WHERE a.co_moeda < b.co_moeda GROUP BY ALL HAVING count(*) >= 20
