SELECT row_number() OVER (
        ORDER BY id_viagem, num_proposta NULLS FIRST, nome_orgao_pagador NULLS FIRST,
            nome_ug_pagadora NULLS FIRST, tipo_pagamento, valor NULLS FIRST
    ) AS id_pagamento, *
FROM payments_without_ids
