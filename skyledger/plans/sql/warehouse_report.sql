-- Values pass through text, which keeps every digit of a decimal.
WITH written AS (
    SELECT 'q1_iss_por_hora' AS query_name, row_number() OVER (ORDER BY hour_utc) AS row_no,
           MAP {'hora_utc': hour_utc::TEXT, 'total_registros': row_count::TEXT,
                'lat_media': mean_latitude::TEXT, 'lon_media': mean_longitude::TEXT} AS fields
    FROM {{positions_by_hour}}
    UNION ALL
    SELECT 'q2_neo_mais_proximos', row_number() OVER (),
           MAP {'neo_id': object_id, 'nome': name, 'distancia_km': distance_km::TEXT,
                'velocidade_kms': velocity_kms::TEXT, 'diametro_metros': diameter_m::TEXT,
                'potencialmente_perigoso': hazard_label, 'data_referencia': reference_date}
    FROM {{closest_approaches}}
    UNION ALL
    SELECT 'q3_distancia_mensal_neo', row_number() OVER (ORDER BY month),
           MAP {'mes_referencia': month, 'total_neos': row_count::TEXT,
                'distancia_media_km': mean_distance_km::TEXT,
                'distancia_minima_km': min_distance_km::TEXT,
                'distancia_maxima_km': max_distance_km::TEXT}
    FROM {{monthly_distance}}
    UNION ALL
    SELECT 'q4_iss_por_quadrante', row_number() OVER (ORDER BY row_count DESC, quadrant),
           MAP {'quadrante': quadrant, 'total_registros': row_count::TEXT,
                'lat_minima': min_latitude::TEXT, 'lat_maxima': max_latitude::TEXT,
                'lon_minima': min_longitude::TEXT, 'lon_maxima': max_longitude::TEXT}
    FROM {{positions_by_quadrant}}
    UNION ALL
    SELECT 'q5_ranking_neos_perigosos',
           row_number() OVER (ORDER BY velocity_rank, object_id, reference_date),
           MAP {'neo_id': object_id, 'nome': name, 'velocidade_kms': velocity_kms::TEXT,
                'distancia_em_distancias_lunares': lunar_distances::TEXT,
                'diametro_metros': diameter_m::TEXT, 'magnitude': magnitude::TEXT,
                'data_referencia': reference_date, 'ranking_velocidade': velocity_rank::TEXT}
    FROM {{hazard_ranking}}
), cells AS (
    SELECT query_name, row_no, row_count, unnest(map_keys(fields)) AS field_name,
           unnest(map_values(fields)) AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY query_name) AS row_count FROM written)
), typed AS (
    SELECT *, field_name IN ('neo_id', 'nome', 'potencialmente_perigoso', 'data_referencia',
                             'mes_referencia', 'quadrante') AS is_text
    FROM cells
)
SELECT query_name, row_no, field_name, if(is_text, value, NULL) AS text_value,
       if(is_text, NULL, value)::DECIMAL(24, 4) AS number_value, 'ok' AS status, row_count
FROM typed
