-- One row per column of the four raw tables, even if they are empty.
SELECT 'raw_viagem' AS table_name, column_name FROM (DESCRIBE raw_viagem)
UNION ALL
SELECT 'raw_pagamento' AS table_name, column_name FROM (DESCRIBE raw_pagamento)
UNION ALL
SELECT 'raw_passagem' AS table_name, column_name FROM (DESCRIBE raw_passagem)
UNION ALL
SELECT 'raw_trecho' AS table_name, column_name FROM (DESCRIBE raw_trecho)
