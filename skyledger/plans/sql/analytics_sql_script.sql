SELECT object_id AS neo_id, name AS nome, distance_km AS distancia_km, velocity_kms AS velocidade_kms,
       diameter_m AS diametro_metros, strip_accents(hazard_label) AS potencialmente_perigoso,
       reference_date AS data_referencia
FROM {{closest_approaches}}
