SELECT id_viagem, tipo_pagamento, nome_orgao_pagador, valor,
    nome_orgao_superior, situacao, data_inicio, valor_total
FROM payments_without_ids JOIN silver_trips USING (id_viagem)
