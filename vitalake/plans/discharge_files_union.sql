SELECT
    file_name, field['id'] AS id, field['unidad'] AS unidad, field['egreso'] AS egreso,
    field['ingre'] AS ingre, field['dias_esta'] AS dias_esta, field['cveedad'] AS cveedad,
    field['edad'] AS edad, field['nacioen'] AS nacioen, field['sexo'] AS sexo,
    field['entidad'] AS entidad, field['munic'] AS munic, field['motegre'] AS motegre,
    field['afecprin'] AS afecprin, field['vez'] AS vez,
    field['mes_estadistico'] AS mes_estadistico, field['observaciones'] AS observaciones
FROM {{bronze_records}}
WHERE kind = 'discharges'
