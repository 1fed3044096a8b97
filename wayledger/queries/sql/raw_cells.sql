-- One row per value of the four raw tables.
SELECT 'raw_viagem' AS table_name, trip AS id_viagem, column_name, text
FROM (SELECT trim(id_viagem, ' ') AS trip, * FROM raw_viagem)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
UNION ALL
SELECT 'raw_pagamento' AS table_name, trip AS id_viagem, column_name, text
FROM (SELECT trim(id_viagem, ' ') AS trip, * FROM raw_pagamento)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
UNION ALL
SELECT 'raw_passagem' AS table_name, trip AS id_viagem, column_name, text
FROM (SELECT trim(id_viagem, ' ') AS trip, * FROM raw_passagem)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
UNION ALL
SELECT 'raw_trecho' AS table_name, trip AS id_viagem, column_name, text
FROM (SELECT trim(id_viagem, ' ') AS trip, * FROM raw_trecho)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (trip))))
