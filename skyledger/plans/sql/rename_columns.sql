SELECT *
FROM stored_approaches AS warehouse(
    NEO_ID, NOME, DATA_REFERENCIA, DATA_APROXIMACAO, DIAMETRO_KM_AVG, VELOCIDADE_KMS, DISTANCIA_KM,
    IS_PERIGOSO, MAGNITUDE, INGESTION_TS, SOURCE)
