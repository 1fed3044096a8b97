-- Silver legs with both ends as folded places.
SELECT *,
    lower(strip_accents(origem_cidade || '/' || origem_uf)) AS origin,
    lower(strip_accents(destino_cidade || '/' || destino_uf)) AS destination
FROM legs_without_ids
