-- Silver trips with the spelling under which their agency is reported.
SELECT *,
    min(nome_orgao_superior) OVER (PARTITION BY lower(strip_accents(nome_orgao_superior))) AS orgao
FROM silver_trips
