-- uses: verdicts
SELECT snapshot_id, endpoint_id, fetched_at, qtd, verdict FROM verdicts
