-- uses: verdicts
SELECT snapshot_id, endpoint_id, qtd, verdict, if(verdict = 'valido', 'Quantidade OK', 'Quantidade não OK') AS message
FROM verdicts
