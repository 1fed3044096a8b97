SELECT table_name, column_name, row_count, null_rows, blank_rows AS empty_rows,
    null_rows = 0 AS passed
FROM quality_profile
WHERE column_name IN ('id_viagem', 'tipo_pagamento')
   OR (table_name = 'raw_viagem' AND column_name = 'nome_orgao_superior')
