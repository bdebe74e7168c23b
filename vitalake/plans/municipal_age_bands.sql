-- Eighteen rows for each population row of the country's own entities.
SELECT *, AGE_BAND(age) AS rango_edad
FROM (
    SELECT
        clave_ent, clave, ano, sexo, pob_total,
        unnest(range(0, 90, 5)) AS age,
        unnest([
            pob_00_04, pob_05_09, pob_010_014, pob_015_019, pob_20_24, pob_25_29,
            pob_30_34, pob_35_39, pob_40_44, pob_45_49, pob_50_54, pob_55_59,
            pob_60_64, pob_65_69, pob_70_74, pob_75_79, pob_80_84, pob_85_mm
        ]) AS people
    FROM population
    WHERE clave_ent <= 32
)
