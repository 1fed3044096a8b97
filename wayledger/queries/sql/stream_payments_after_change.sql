SELECT trips.record_id AS trip_record_id, payments.record_id AS payment_record_id,
    id_viagem, situacao, tipo_pagamento, valor
FROM trip_versions trips JOIN judged_payments payments USING (id_viagem)
WHERE reason IS NULL
  AND payments.issued_at BETWEEN trips.issued_at AND trips.issued_at + INTERVAL 168 HOURS
