SELECT rank_no, orgao, custo_total,
    CAST(sum(custo_total) OVER () AS DECIMAL(22,2)) AS top_total,
    custo_total / nullif(sum(custo_total) OVER (), 0) AS share_of_top,
    custo_total / (SELECT nullif(sum(valor_total), 0) FROM silver_trips) AS share_of_all
FROM top_agencies_by_cost
