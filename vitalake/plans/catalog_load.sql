WITH layouts (catalogo, key_column, label_column) AS (
    VALUES
        ('entidades', 'EDO', 'DESCRIP'), ('causas', 'CLAVE', 'NOMBRE'),
        ('tipo_def', 'CVE', 'DESCRIP'), ('sino', 'IDSINO', 'DESCRIP'),
        ('sexo', 'IDSEXO', 'DESCRIP'), ('mot_egreso', 'IDCATMOTEGRESO', 'DESCRIP'),
        ('meses', 'IDMES', 'MES'), ('vez', 'IDVEZ', 'DESCRIP')
),
files AS (
    SELECT
        layouts.*, regexp_replace(hex(content), '^EFBBBF', '') AS digits,
        list_transform(
            split(if(catalogo = 'mot_egreso', LATIN_1(digits), try(decode(unhex(digits)))), chr(10)),
            lambda raw: regexp_replace(raw, '\r$', '')
        ) AS lines
    FROM catalog_files
    JOIN layouts USING (catalogo)
),
cells AS (
    SELECT
        *,
        if(catalogo = 'tipo_def', COMMA_FIELDS(header), BAR_FIELDS(header)) AS names,
        if(catalogo = 'tipo_def', COMMA_FIELDS(line), BAR_FIELDS(line)) AS fields
    FROM (SELECT * EXCLUDE (digits, lines), upper(lines[1]) AS header, unnest(lines[2:]) AS line FROM files)
    WHERE line != ''
),
entries AS (
    SELECT
        catalogo, nullif(fields[list_position(names, key_column)], '') AS raw_key,
        if(catalogo = 'causas', raw_key, READ_INT(raw_key)::VARCHAR) AS code,
        nullif(fields[list_position(names, label_column)], '') AS label
    FROM cells
)
SELECT
    catalogo, code, label,
    CASE
        WHEN code IS NULL THEN 'bad_key'
        WHEN count(*) OVER (PARTITION BY catalogo, code) > 1 THEN 'duplicate_key'
        ELSE 'ok'
    END AS status,
    count(code) OVER (PARTITION BY catalogo) = count(DISTINCT code) OVER (PARTITION BY catalogo)
        AS accepted
FROM entries
