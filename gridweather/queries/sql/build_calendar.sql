SELECT strftime(fecha, '%Y%m%d')::INT AS fecha_id, fecha, year(fecha)::INT AS anio,
       month(fecha)::INT AS mes, day(fecha)::INT AS dia, quarter(fecha)::INT AS trimestre,
       weekofyear(fecha)::INT AS semana_anio, (dayofweek(fecha) + 1)::INT AS dia_semana_num,
       isodow(fecha) >= 6 AS es_fin_de_semana
FROM ${daily_mart}
