-- The five standard analyses in Spark SQL, with the column names that warehouse users know.
-- A cast to a narrower decimal rounds halves away from zero.

-- Readings and mean coordinates per UTC hour of day.
SELECT hora_utc,
       count(*) AS total_registros,
       (sum(latitude) / count(*))::decimal(9, 4) AS lat_media,
       (sum(longitude) / count(*))::decimal(9, 4) AS lon_media
FROM iss_positions
GROUP BY ALL
ORDER BY hora_utc NULLS LAST;

-- The ten nearest approaches, picked and ordered before anything is rounded.
SELECT neo_id,
       nome,
       distancia_km::decimal(18, 0) AS distancia_km,
       velocidade_kms::decimal(10, 3) AS velocidade_kms,
       (diametro_km_avg * 1000)::decimal(11, 1) AS diametro_metros,
       if(is_perigoso = 1, 'SIM', 'NAO') AS potencialmente_perigoso,
       data_referencia::string AS data_referencia
FROM neo_objects AS stored
ORDER BY stored.distancia_km NULLS LAST, stored.neo_id, stored.data_referencia
LIMIT 10;

-- Miss distances per month. Cutting the mean after one place keeps its rounding exact.
SELECT substring_index(data_referencia::string, '-', 2) AS mes_referencia,
       count(*) AS total_neos,
       ((sum(distancia_km) * 10 DIV count(distancia_km)) * 0.1)::decimal(18, 0) AS distancia_media_km,
       min(distancia_km)::decimal(18, 0) AS distancia_minima_km,
       max(distancia_km)::decimal(18, 0) AS distancia_maxima_km
FROM neo_objects
GROUP BY ALL
ORDER BY mes_referencia;

-- Readings and their bounding box per quadrant.
SELECT quadrante,
       count(*) AS total_registros,
       min(latitude)::decimal(9, 4) AS lat_minima,
       max(latitude)::decimal(9, 4) AS lat_maxima,
       min(longitude)::decimal(9, 4) AS lon_minima,
       max(longitude)::decimal(9, 4) AS lon_maxima
FROM iss_positions
GROUP BY ALL
ORDER BY total_registros DESC, quadrante NULLS LAST;

-- Hazardous approaches by velocity, unknown ones first. A plain RANK would sort them all in one
-- task, so distinct velocities are ranked in bands of 1 km/s: the column's type allows a million
-- values per band at most. The salt spreads the rows of a common velocity in the last join.
WITH hazardous AS (
    SELECT *,
           coalesce(velocidade_kms, 1000000) AS speed,
           pmod(hash(neo_id, data_referencia), 1024) AS salt
    FROM neo_objects
    WHERE is_perigoso = 1
), speeds AS (
    SELECT speed, floor(speed) AS band, count(*) AS ties, collect_set(salt) AS salts
    FROM hazardous
    GROUP BY speed
), bands AS (
    SELECT band, sum(sum(ties)) OVER (ORDER BY band DESC) - sum(ties) AS faster
    FROM speeds
    GROUP BY band
), places AS (
    SELECT speed, salts,
           1 + faster + sum(ties) OVER (PARTITION BY band ORDER BY speed DESC) - ties AS place
    FROM speeds JOIN bands USING (band)
)
SELECT neo_id,
       nome,
       velocidade_kms::decimal(10, 3) AS velocidade_kms,
       (distancia_km / 384400)::decimal(16, 4) AS distancia_em_distancias_lunares,
       (diametro_km_avg * 1000)::decimal(11, 1) AS diametro_metros,
       magnitude::decimal(8, 2) AS magnitude,
       data_referencia::string AS data_referencia,
       place AS ranking_velocidade
FROM hazardous JOIN (SELECT speed, place, explode(salts) AS salt FROM places) USING (speed, salt)
ORDER BY ranking_velocidade, neo_id, data_referencia;
