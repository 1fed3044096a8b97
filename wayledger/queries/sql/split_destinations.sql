WITH lists AS (
    SELECT id_viagem,
        [trim(piece, ' ') FOR piece IN string_split(destinos, ',') IF trim(piece, ' ') <> '']
            AS list
    FROM silver_trips
), pieces AS (
    SELECT id_viagem, generate_subscripts(list, 1) AS item_no, unnest(list) AS piece FROM lists
), items AS (
    SELECT id_viagem, CAST(item_no AS INTEGER) AS item_no,
        nullif(trim(regexp_replace(piece, '/[^/]*$', ''), ' '), '') AS city,
        nullif(trim(regexp_extract(piece, '/([^/]*)$', 1), ' '), '') AS state_or_country
    FROM pieces
)
SELECT *, EXISTS (
    SELECT 1 FROM legs_without_ids legs
    WHERE legs.id_viagem = items.id_viagem
      AND lower(strip_accents(destino_cidade)) = lower(strip_accents(city))
) AS reached
FROM items
